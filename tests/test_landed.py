"""Landed-file jobs: CSV parse against a brute-force reader, keyed JSON round trips, SQL for the rest."""

import csv
import json
import os

import pytest

from compare import assert_same_rows, duckdb_result
from ledgerloom.jobs import landed as Ld
from ledgerloom.operators.records import parse_csv_text
from ledgerloom.schemas import APPLICATION_FIELDS, string_schema

SCALES = ["sf0.01", "odd"]


def _folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _brute_force_csv(folder):
    lines = duckdb_result(folder, "SELECT line FROM app_file_lines WHERE starts_with(file_name, 'landing/csv/') "
                                  "AND line <> ''")["line"]
    out = []
    for line in lines:
        rec = (next(csv.reader([line])) + [None] * 41)[:41]
        out.append(tuple(None if v == "" else v for v in rec))
    return sorted(map(str, out))


@pytest.mark.parametrize("scale", SCALES)
def test_csv_stream_matches_brute_force(spark, scale):
    got = [tuple(r) for r in Ld.csv_directory_stream(spark, _folder(scale)).collect()]
    assert sorted(map(str, got)) == _brute_force_csv(_folder(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_published_json_reads_back_as_the_row(spark, scale):
    back = []
    for r in Ld.csv_publish_keyed_json(spark, _folder(scale)).collect():
        d = json.loads(r["value"])
        assert r["key"] == d.get("cca_app_num")
        back.append(tuple(d.get(n) for n in APPLICATION_FIELDS))
    assert sorted(map(str, back)) == _brute_force_csv(_folder(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_relay_returns_the_rows(spark, scale):
    df = Ld.json_relay(spark, _folder(scale))
    assert df.columns == APPLICATION_FIELDS + ["timestamp"]
    rows = [tuple(r)[:41] for r in df.collect()]
    assert sorted(map(str, rows)) == _brute_force_csv(_folder(scale))


@pytest.mark.parametrize("scale", SCALES)
def test_space_delimited_and_logs_match_sql(spark, scale):
    folder = _folder(scale)
    assert_same_rows(Ld.space_delimited_file_stream(spark, folder), folder, Ld.SPACE_DELIMITED_SQL)
    assert_same_rows(Ld.text_file_to_new_table(spark, folder), folder, Ld.TEXT_FILE_TO_NEW_TABLE_SQL)


def test_new_table_refuses_to_overwrite(spark, sf001):
    from ledgerloom.session import run_database
    name = f"`{run_database(spark, 'exists')}`.lines"
    first = Ld.text_file_to_new_table(spark, sf001, name).count()
    with pytest.raises(Exception):
        Ld.text_file_to_new_table(spark, sf001, name)
    assert spark.table(name).count() == first


def test_csv_parse_edge_rows(spark):
    # Made-up lines: an empty middle field, a quoted comma, a short record and an extra field.
    df = spark.createDataFrame([("a,,c",), ('"x,y",z',), ("p",), ("1,2,3,4",)], "line string")
    rows = [tuple(r) for r in parse_csv_text(df, string_schema(["f1", "f2", "f3"])).collect()]
    assert rows == [("a", None, "c"), ("x,y", "z", None), ("p", None, None), ("1", "2", "3")]


def test_file_stream_sources_read_each_file_once(spark, tmp_path):
    from ledgerloom.streaming.sinks import run_to_end, trigger_options, write_files
    from ledgerloom.streaming.sources import read_csv_stream

    # Made-up landed files: a headerless CSV with a quoted comma, and a space-delimited file with a header.
    csv_dir, ssv_dir = tmp_path / "csv", tmp_path / "ssv"
    csv_dir.mkdir()
    ssv_dir.mkdir()
    (csv_dir / "a.csv").write_text('1,"x,y",z\n2,,w\n')
    (ssv_dir / "b.txt").write_text('id city note\n7 "Old Town" q\n8 Hill\n')
    out = []
    for folder, schema, opts in ((csv_dir, string_schema(["f1", "f2", "f3"]), {}),
                                 (ssv_dir, string_schema(["id", "city", "note"]),
                                  {"sep": " ", "header": True, "quote": None})):
        stream = read_csv_stream(spark, str(folder), schema, **opts)
        base = tmp_path / f"out-{folder.name}"
        run_to_end(write_files(stream, str(base / "out"), str(base / "checkpoint"),
                               trigger_options(available_now=True)))
        out.append(sorted(tuple(r) for r in spark.read.schema(schema).parquet(str(base / "out")).collect()))
    assert out[0] == [("1", "x,y", "z"), ("2", None, "w")]
    assert out[1] == [("7", '"Old', 'Town"'), ("8", "Hill", None)]
