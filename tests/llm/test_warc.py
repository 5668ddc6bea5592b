"""Archives read back against the pages that went in."""

import hashlib

from ledgerloom.llm import warc


def expected(pages):
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0])):
        if len((html or "").encode()) >= 100:
            first.setdefault(html, page_id)
    out = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        to = first.get(html) if page_id is not None else None
        revisit = to is not None and to != page_id
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                    to if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path, monkeypatch):
    long = "<p>Äß — copied</p>" * 20
    pages = [(i, f"https://h{i % 7}.Example.org/p/{i % 5}?q=ü x", long if i % 3 == 0 else f"<p>{i}</p>" * (i % 40)) for i in range(3000)]
    # Made-up odd rows: no URL, no page, line breaks in a URL, header-like payloads, repeated rows, no id.
    pages += [(5000, None, "x"), (5001, "", None), (5002, "no scheme\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n" * 9),
              (5003, "http://a.b", "y" * 99), (5004, "http://a.b", "y" * 99), (5005, "http://a.b/\t", "z" * 100),
              (5005, "http://a.b/\t", "z" * 100), (5006, "http://a.b", "z" * 100), (None, "http://n", "w" * 200)]
    df = spark.createDataFrame([(*p, "k", 0) for p in pages], "page_id long, url string, html string, key string, size int")
    got = warc.archive_round_trip(df.repartition(4), f"file://{tmp_path}/a").drop("payload").collect()
    assert sorted(map(tuple, got), key=str) == expected(pages)


def test_lookup_reads_one_record(spark, tmp_path):
    df = spark.createDataFrame([(i, f"http://x.org/{i}", f"body {i}") for i in range(2500)], "page_id long, url string, html string")
    folder = f"{tmp_path}/b"
    directory = warc.build_index(warc.write_archives(warc.with_references(df), folder), folder)
    assert len(directory) >= 3
    archive = warc.Archive(folder, directory)
    assert [r["payload"] for r in archive.records([warc.capture_key("http://x.org/77", 77)])] == [b"body 77"]
    assert not list(archive.records(["org,x)/none 1", "", "zzz"]))


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(empty, f"{tmp_path}/c").count() == 0
