"""Token ids against the tokenizers library, and exact round trips."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerloom.llm import merge_tree as M

ODD = [None, "", " ", "\n\n  \n a", "don't we'll I'M", "naïve café Ünïcödé", "日本語のテキスト", "👩‍👩‍👧‍👦 🏳️‍🌈", "a" * 3000,
       "=" * 300, "12345 67,8", "\x00\x01\x7f\x85\xa0", "<|endoftext|>", "x<|endoftext|><|endoftext|> y", "՘a \U00033479b1",
       "tab\tand\r\nline", "repeated", "repeated", "ÿþ"]


@pytest.fixture(scope="module")
def vocabulary():
    return M.read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], M.VOCABULARY_FILE))


def test_ids_match_the_library(vocabulary, library):
    code, rng = M.coder(vocabulary), random.Random(4)
    alphabets = ["aab eé ", "0123 \n\t.", "abcdefghij klmnop'st", "日本語テキスト한국어 ß", "-=_* \n", "aaaaab", "the an in"]
    made = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 90))) for _ in range(4000)]
    texts = made + [t or "" for t in ODD]
    for text, ids in zip(texts, code.encode(texts)):
        ids = ids.tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert code.decode(ids) == text.encode()


def test_documents_round_trip(spark, vocabulary, library):
    docs = spark.createDataFrame([*enumerate(ODD), (None, "no id")], "doc_id long, text string")
    docs = docs.selectExpr("*", "doc_id AS ids", "text AS n_tokens").repartition(3)
    encoded = M.encode(docs, vocabulary)
    expected = {**{i: t or "" for i, t in enumerate(ODD)}, None: "no id"}
    assert {r.doc_id: r.text for r in M.decode(encoded, vocabulary).collect()} == expected
    for row in M.decode(encoded, vocabulary, digests=True).collect():
        ids = library.encode(expected[row.doc_id], add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        text = library.decode(ids, skip_special_tokens=False)
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_bytes_that_are_no_character(spark, vocabulary, library):
    half = library.encode("日", add_special_tokens=False).ids[:1]
    one = spark.createDataFrame([(1, half), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in M.decode(one, vocabulary).collect()} == {1: library.decode(half), 2: ""}


def test_empty_table(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert M.decode(M.encode(empty, vocabulary), vocabulary).count() == 0
