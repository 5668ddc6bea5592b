"""Token ids against the tiktoken library, and exact round trips."""

import base64
import hashlib
import random

import pytest
import tiktoken

from ledgerloom.llm import bpe

ODD = [None, "", " ", "\n\n  \n a", "don't we'll I'M", "naïve café Ünïcödé", "日本語のテキスト", "👩‍👩‍👧‍👦 🏳️‍🌈", "a" * 5000,
       "=" * 300, "12345 67,8", "\x00\x01\x7f\x85\xa0", "<|endoftext|>", "tab\tand\r\nline", "repeated", "repeated", "ÿþ"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def other(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("other", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_match_another_library(ranks, other):
    code, rng = bpe.coder(ranks), random.Random(4)
    alphabets = ["aab eé ", "0123 \n\t.", "abcdefghij klmnop'st", "日本語テキスト한국어 ß", "-=_* \n"]
    made = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60))) for _ in range(5000)]
    for text in made + [t or "" for t in ODD]:
        ids = code.encode(text).tolist()
        assert ids == other.encode_ordinary(text)
        assert code.decode(ids) == text.encode()


def test_round_trip_keeps_every_row(spark, ranks, other):
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(ODD)] + [(None, "no id", [0])],
                                 "doc_id long, text string, ids array<int>").repartition(3)
    encoded = bpe.encode(docs, ranks, offsets=True)
    for row in encoded.collect():
        text = ODD[row.doc_id] or "" if row.doc_id is not None else "no id"
        assert row.ids == other.encode_ordinary(text)
        assert row.ends == [len(b"".join(map(other.decode_single_token_bytes, row.ids[:k + 1]))) for k in range(len(row.ids))]
    decoded = {r.doc_id: bytes(r.bytes) for r in bpe.decode(encoded, ranks).collect()}
    assert decoded == {**{i: (t or "").encode() for i, t in enumerate(ODD)}, None: b"no id"}


def test_digests_over_stored_tables(spark, tmp_path, other):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in bpe.token_digests(spark, str(tmp_path)).collect():
        ids = other.encode_ordinary(ODD[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((ODD[row.doc_id] or "").encode()).hexdigest()


def test_empty_table(spark, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty, ranks), ranks).count() == 0
