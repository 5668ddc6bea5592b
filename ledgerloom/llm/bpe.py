"""Byte-level BPE encoding and decoding over Arrow batches.

A rank file (one base64 token and its id per line) becomes a ``tokenizers``
BPE model: every byte is written as one printable character, as byte-level
vocabularies do, and every way to join two tokens into a third is a merge,
ordered by the third's rank.  Texts are cut by the split pattern; each
different piece is encoded once and then looked up, since words repeat.
Decoding reverses the byte table on whole id sequences, so a character whose
bytes fall into several tokens comes back intact.

Letters and digits are those of the ``regex`` package; it may know characters
added to Unicode lately that other tokenizer libraries still cut off.
"""

from __future__ import annotations

import base64
import os
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from ledgerloom.llm.words import map_blocks
from ledgerloom.sources.tables import read_parquet_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces remembered per worker; beyond it the memory starts anew.
REMEMBERED_PIECES = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Coder:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens], np.int32)
        self.characters = "".join(byte_characters())
        joins = [(rank, self._written(token[:at]), self._written(token[at:]))
                 for token, rank in ranks.items() for at in range(1, len(token))
                 if token[:at] in ranks and token[at:] in ranks]
        vocabulary = {self._written(token): rank for token, rank in ranks.items()}
        self.model = Tokenizer(models.BPE(vocabulary, [(a, b) for _, a, b in sorted(joins, key=lambda j: j[0])],
                                          ignore_merges=True))
        self.model.pre_tokenizer = pre_tokenizers.Split("\n", "removed")  # no byte is written as a line feed
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def _written(self, data: bytes) -> str:
        return charmap_decode(data, "strict", self.characters)[0]

    def encode(self, text: str) -> np.ndarray:
        pieces = self.pieces(text)
        if new := list(set(pieces).difference(self.known)):
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
                new = list(set(pieces))
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces, many to a call, each separately; token lengths tell which ids are whose."""
        for at in range(0, len(pieces), 512):
            part = [p.encode() for p in pieces[at:at + 512]]
            ids = np.array(self.model.encode("\n".join(map(self._written, part)), add_special_tokens=False).ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([*map(len, part)])) + 1
            data = ids.tobytes()
            self.known.update(zip(pieces[at:at + 512], (data[4 * a:4 * b] for a, b in zip([0, *ends.tolist()], ends.tolist()))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def coder(rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> Coder:
    """The coder of a vocabulary, built once per worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return Coder(rank_lines, pattern)


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file; by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, offsets: bool = False, digests: bool = False) -> DataFrame:
    """(doc_id, ids) for documents (doc_id, text), without special tokens.

    With ``offsets`` also ``ends``: each token's end as a byte position in the
    UTF-8 text; with ``digests`` also ``text_sha256``.  NULL and empty texts give empty lists; every input row gives
    one output row; other columns are ignored.
    """

    def run(block: pa.RecordBatch) -> dict:
        code = coder(ranks)
        ids = [code.encode(t) if t else np.zeros(0, np.int32) for t in block["text"].to_pylist()]
        at = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        columns = {"doc_id": block["doc_id"], "ids": pa.ListArray.from_arrays(at, np.concatenate(ids))}
        if offsets:
            columns["ends"] = pa.ListArray.from_arrays(
                at, np.concatenate([np.cumsum(code.lengths[i], dtype=np.int32) for i in ids]))
        if digests:
            columns["text_sha256"] = pa.array([sha256((t or "").encode()).hexdigest() for t in block["text"].to_pylist()])
        return columns

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                      "doc_id long, ids array<int>" + ", ends array<int>" * offsets + ", text_sha256 string" * digests)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, bytes): the UTF-8 bytes that the ids stand for; NULL ids give none.  ``text_sha256`` is kept if given."""
    kept = ["doc_id", "ids", *[c for c in encoded.columns if c == "text_sha256"]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [code.decode(i.values.to_numpy().tolist()) if i.is_valid else b"" for i in part["ids"]]
                yield pa.RecordBatch.from_pydict(
                    {c: part[c] for c in kept} | {"bytes": pa.array(texts, pa.binary())})

    return encoded.select(*kept).mapInArrow(
        run, "doc_id long, ids array<int>, " + "text_sha256 string, " * (len(kept) > 2) + "bytes binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return its token count and the digests of its ids and decoded bytes."""
    ranks = read_ranks()
    decoded = decode(encode(read_parquet_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
