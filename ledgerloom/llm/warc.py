"""WARC archives with a two-level capture index.

Pages are written as gzip-compressed WARC records, one member per record.
Each capture gets a key: its URL with the host reversed, so that a domain's
pages sort together, and its page id.  The sorted captures form the index, cut
into compressed blocks; a sparse directory holds the first key of each block.
A lookup searches the directory, reads one block, searches that, and reads
the record's byte range.

Archives and index files are written from the executors to a folder that they
share, through Arrow's file systems.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import map_blocks
from ledgerloom.operators.enrich import join_counted
from ledgerloom.session import freeze, scratch_dir
from ledgerloom.sources.tables import read_parquet_table

#: Equal payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 100
BLOCK_LINES = 1000
#: Most blocks of an index: beyond it blocks grow, so that the directory stays small enough to hand to every task.
MAX_BLOCKS = 50_000
WARC_DATE = "2024-01-01T00:00:00Z"


def capture_key(url: str | None, page_id: int | None) -> str:
    """A sortable key: reversed host, path and query of the URL, then the page id."""
    rest = (url or "").partition("://")[2] or (url or "")
    host = rest.split("/", 1)[0].split("?", 1)[0].split("#", 1)[0]
    reversed_host = ",".join(reversed(host.lower().split(".")))
    return f"{quote(reversed_host + ')' + rest[len(host):], safe=',)/?&=#:%')} {page_id if page_id is not None else '-'}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response record, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", WARC_DATE),
              ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(body))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page id, payload size and digest, type and reference of a record; a stored payload is measured anew."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    page = lambda value: None if value is None or value == "<urn:page:None>" else int(value[len("<urn:page:"):-1])
    stored = fields["WARC-Type"] == "response"
    return {"page_id": page(fields["WARC-Record-ID"]),
            "payload_bytes": len(payload) if stored else int(stated["Content-Length"]),
            "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["WARC-Payload-Digest"][7:],
            "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")),
            "payload": payload if stored else None}


def with_references(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest page id with the same large payload, if it is another."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                         F.sha2(payload, 256).alias("digest"))
    large = freeze(pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest"))
    copied = (large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1))
    revisits = (join_counted(large, copied, "digest", "n", large.count()).where(F.col("page_id") > F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())
    return pages.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages as WARC files below ``folder``; return each capture's key, file and byte range.

    Every task attempt writes files of its own names, and only those of
    successful attempts are listed, so a repeated task leaves no double records.
    """

    def run(block: pa.RecordBatch) -> dict:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, rows = f"{uuid.uuid4().hex}.warc.gz", 0, []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for page_id, url, payload, digest, refers_to in zip(*(block[c].to_pylist() for c in (
                    "page_id", "url", "payload", "digest", "refers_to"))):
                member = gzip.compress(warc_record(page_id, url, payload, digest, refers_to), 3, mtime=0)
                out.write(member)
                rows.append({"key": capture_key(url, page_id), "file": name, "start": at, "size": len(member)})
                at += len(member)
        return {k: [r[k] for r in rows] for k in ("key", "file", "start", "size")}

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1])
    columns = pages.select("page_id", "url", "payload", "digest", "refers_to")
    map_blocks(columns, run, "key string, file string, start long, size long", "payload", 32 << 20).write.parquet(
        f"{folder}/captures")
    return pages.sparkSession.read.parquet(f"{folder}/captures")


def build_index(captures: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Write the sorted, compressed index blocks; return the directory (first key, file, start, size)."""
    lines = max(BLOCK_LINES, captures.count() // MAX_BLOCKS + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, at, waiting, directory = f"{uuid.uuid4().hex}.cdx.gz", 0, [], []
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:

            def flush(rows: list[dict]) -> int:
                text = "\n".join("\t".join(map(str, r.values())) for r in rows)
                size = out.write(gzip.compress(text.encode(), 6, mtime=0))
                directory.append((rows[0]["key"], name, at, size))
                return size

            for batch in batches:
                waiting += batch.to_pylist()
                while len(waiting) >= lines:
                    at += flush(waiting[:lines])
                    waiting = waiting[lines:]
            if waiting:
                flush(waiting)
        for key, file, start, size in directory:
            yield pa.RecordBatch.from_pydict({"key": [key], "file": [file], "start": [start], "size": [size]})

    captures = captures.select("key", "file", "start", "size")
    captures.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, captures.schema).write.parquet(
        f"{folder}/directory")
    return sorted(map(tuple, captures.sparkSession.read.parquet(f"{folder}/directory").collect()))


class Archive:
    """Finds records by key with one search of the directory and one of a block."""

    def __init__(self, folder: str, directory: list[tuple[str, str, int, int]]):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.directory, self.first = directory, [d[0] for d in directory]
        self.open = lru_cache(maxsize=64)(lambda name: self.store.open_input_file(f"{self.root}/{name}"))
        self.block = lru_cache(maxsize=4)(self._block)

    def _read(self, file: str, start: int, size: int) -> bytes:
        return gzip.decompress(self.open(file).read_at(size, start))

    def _block(self, place: int) -> tuple[list[str], list[list[str]]]:
        rows = [line.split("\t") for line in self._read(*self.directory[place][1:]).decode().split("\n")]
        return [r[0] for r in rows], rows

    def locate(self, key: str) -> list[tuple[str, int, int]]:
        """File and byte range of every capture with this key."""
        found, place = [], max(0, bisect_left(self.first, key) - 1)
        while place < len(self.first) and self.first[place] <= key:
            keys, rows = self.block(place)
            found += [(r[1], int(r[2]), int(r[3])) for r in rows[bisect_left(keys, key):bisect_right(keys, key)]]
            place += 1
        return found

    def records(self, keys: list[str]) -> Iterator[dict]:
        """The records of all keys, in the order in which they are stored."""
        for place in sorted(x for key in keys for x in self.locate(key)):
            yield parse_record(self._read(*place))


def fetch(keys: DataFrame, folder: str, directory: list[tuple[str, str, int, int]]) -> DataFrame:
    """Look up capture keys (key) and return the records' fields and payloads, all captures of each distinct key."""
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "payload binary")
    names = [f.split()[0] for f in schema.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = Archive(folder, directory)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = list(archive.records(batch["key"][at:at + 500].to_pylist()))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)

    return (keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, schema))


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages (page_id, url, html) below ``folder`` and read every record back through the index.

    Of equal payloads of MIN_REVISIT_BYTES or more, the smallest page id is a
    response and the others revisit it.  A NULL html is an empty payload;
    repeated rows give a record each; NULL urls and page ids are kept; other
    columns are ignored.
    """
    captures = write_archives(with_references(pages), folder)
    return fetch(captures, folder, build_index(captures, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Payload size, digest and record type of every stored page, as read back from its archive."""
    pages = read_parquet_table(spark, folder, "pages")
    return archive_round_trip(pages, scratch_dir(spark, "warc")).drop("payload")
