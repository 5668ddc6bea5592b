"""BPE encoding and decoding with a segment tree over the ranks of adjacent pairs.

A piece of text starts as one token per byte.  Each pair of neighbours that
the vocabulary can merge has a rank; a segment tree over the pairs' places
keeps the least rank, the leftmost of equals, at its root.  A merge changes the
pairs at three places, so only the paths from there to the root are renewed,
until no pair can merge.  Many pieces are encoded side by side: one NumPy step
does the next merge of each.

The vocabulary is the text of a ``tokenizers`` file with a byte-level BPE
model, and texts are cut as that library cuts them.  Letters and digits are
those of Python's own Unicode tables.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import SPLIT_PATTERN, byte_characters
from ledgerloom.llm.words import map_blocks
from ledgerloom.sources.tables import read_parquet_table

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Pieces remembered per worker; beyond it the memory starts anew.
REMEMBERED_PIECES = 500_000
#: Places of all trees that are worked on at once.
PLACES_AT_ONCE = 1 << 19
#: Text whose new pieces are encoded side by side.
BLOCK_BYTES = 1 << 21
_NO_PAIR = np.int64(1 << 62)


@lru_cache(maxsize=1)
def _newer_letters() -> re.Pattern:
    """Characters that ``regex`` takes for letters or digits and Python's tables do not know yet."""
    known = regex.compile(r"[\p{L}\p{N}]").match
    return re.compile("[" + "".join(c for c in map(chr, range(0x558, 0x110000))
                                    if unicodedata.category(c) == "Cn" and known(c)) + "]")


_beyond_latin = re.compile("[՘-\U0010ffff]").search


class MergeCoder:
    """Encodes and decodes with the merges of one vocabulary file."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        ids, merges = file["model"]["vocab"], file["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        characters = byte_characters()
        self.of_byte = np.array([ids[c] for c in characters], np.int32)
        added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        self.added = {text: np.array([i], np.int32).tobytes() for text, i in added.items()}
        self.at_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        value = {c: b for b, c in enumerate(characters)}
        self.tokens = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for text, i in ids.items():
            self.tokens[i] = bytes(map(value.__getitem__, text))
        for text, i in added.items():
            self.tokens[i] = text.encode()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        if _beyond_latin(text) and _newer_letters().search(text):
            # Neither letters nor digits: cut a text that has a symbol in their place.
            lengths = [len(p) for p in self.split(_newer_letters().sub("☃", text))]
            ends = np.cumsum(lengths).tolist()
            return [text[b - n:b] for n, b in zip(lengths, ends)]
        return self.split(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; an added token of the vocabulary stands for its own text."""
        cut = [self.pieces(t) if not self.at_added or not self.at_added.search(t)
               else [p for part in self.at_added.split(t) for p in ([part] if part in self.added else self.pieces(part))]
               for t in texts]
        if len(self.known) > REMEMBERED_PIECES:
            self.known = {}
        self.known |= self.added
        self.learn(list(set().union(*cut).difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def learn(self, pieces: list[str]) -> None:
        """Encode new pieces, those of like length together."""
        data = [p.encode() for p in pieces]
        sizes = np.array([len(d) for d in data])
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for width in np.unique(widths).tolist():
            rows = np.flatnonzero(widths == width)
            for at in range(0, len(rows), max(1, PLACES_AT_ONCE // width)):
                part = rows[at:at + max(1, PLACES_AT_ONCE // width)]
                ids, counts = self.merge([data[i] for i in part.tolist()], sizes[part], width)
                raw, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
                self.known.update(zip((pieces[i] for i in part.tolist()),
                                      (raw[a:b] for a, b in zip([0, *ends], ends))))

    def _keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair in one number, so that the least is the leftmost of the lowest rank."""
        pair = left.astype(np.int64) << 32 | right
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pair, self.ranks[found] * width + place, _NO_PAIR)

    def merge(self, data: list[bytes], sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and each piece's number of them; no piece is longer than ``width``.

        Piece ``i`` has the places from ``i * width`` on; its tree has twice as many nodes, of which node 1 is the
        root and the second half are the leaves.
        """
        place = np.arange(width)
        alive = (place < sizes[:, None]).ravel()
        ids = np.zeros(len(alive), np.int32)
        ids[alive] = self.of_byte[np.frombuffer(b"".join(data), np.uint8)]
        left = np.flatnonzero(alive[:-1] & alive[1:] & (np.arange(1, len(alive)) % width > 0))
        leaves = np.full((len(data), width), _NO_PAIR)
        leaves.ravel()[left] = self._keys(ids[left], ids[left + 1], left % width, width)
        levels = [leaves]
        while levels[-1].shape[1] > 1:
            levels.append(np.minimum(levels[-1][:, ::2], levels[-1][:, 1::2]))
        tree = np.concatenate([levels[-1], *levels[::-1]], axis=1).ravel()
        # Neighbours of each place among the tokens left; -1 at either end.
        after = np.where(place + 1 < sizes[:, None], np.arange(len(alive)).reshape(-1, width) + 1, -1).ravel()
        before = np.where(place > 0, np.arange(len(alive)).reshape(-1, width) - 1, -1).ravel()
        row = np.arange(len(data))
        while True:
            root = tree.take(2 * width * row + 1)
            open_ = root < _NO_PAIR
            row, root = row[open_], root[open_]
            if not len(row):
                return ids[alive], alive.reshape(-1, width).sum(axis=1)
            rank, at = np.divmod(root, width)
            at += row * width
            gone = after.take(at)
            following, preceding = after.take(gone), before.take(at)
            new = self.merged.take(rank)
            ids[at], alive[gone], after[at] = new, False, following
            more, last = following >= 0, preceding >= 0
            before[following[more]] = at[more]
            # A leaf lies ``width * (piece + 1)`` beyond its place.
            shift = width * (row + 1)
            tree[gone + shift] = _NO_PAIR
            tree[at + shift] = np.where(more, self._keys(new, ids.take(following), at % width, width), _NO_PAIR)
            earlier = preceding[last]
            tree[earlier + shift[last]] = self._keys(ids.take(earlier), new[last], earlier % width, width)
            base = np.concatenate([row, row, row[last]]) * (2 * width)
            nodes = np.concatenate([at + shift, gone + shift, earlier + shift[last]]) - base
            for _ in range(width.bit_length() - 1):
                nodes >>= 1
                children = base + 2 * nodes
                tree[base + nodes] = np.minimum(tree.take(children), tree.take(children + 1))


@lru_cache(maxsize=1)
def coder(vocabulary: str) -> MergeCoder:
    """The coder of a vocabulary, built once per worker process."""
    return MergeCoder(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for documents (doc_id, text), without special tokens around them.

    NULL and empty texts give empty lists; every row gives one row, repeated
    ones too; other columns are ignored.
    """

    def run(block: pa.RecordBatch) -> dict:
        code = coder(vocabulary)
        ids = code.encode([t or "" for t in block["text"].to_pylist()])
        at = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return {"doc_id": block["doc_id"], "ids": pa.ListArray.from_arrays(at, np.concatenate(ids))}

    return map_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                      "doc_id long, ids array<int>", size=BLOCK_BYTES)


def decode(encoded: DataFrame, vocabulary: str, digests: bool = False) -> DataFrame:
    """(doc_id, text) that the ids stand for; bytes that are no character become U+FFFD, NULL ids the empty text.

    With ``digests`` instead (doc_id, n_tokens, ids_sha256, decoded_sha256), the
    ids hashed as little-endian 32-bit numbers and the text as UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32) for i in part["ids"]]
                texts = [code.decode(i.tolist()).decode("utf-8", "replace") for i in ids]
                columns = {"doc_id": part["doc_id"]}
                if digests:
                    columns |= {"n_tokens": pa.array([*map(len, ids)], pa.int64()),
                                "ids_sha256": pa.array([sha256(i.astype("<u4").tobytes()).hexdigest() for i in ids]),
                                "decoded_sha256": pa.array([sha256(t.encode()).hexdigest() for t in texts])}
                else:
                    columns["text"] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, " + (
        "n_tokens long, ids_sha256 string, decoded_sha256 string" if digests else "text string"))


def merged_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every stored document; its token count and the digests of its ids and decoded text."""
    vocabulary = read_vocabulary()
    return decode(encode(read_parquet_table(spark, folder, "documents"), vocabulary), vocabulary, digests=True)
