"""Hand-worked cases for conversions, version order, parsing and micro-batch sinks.

All rows here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import hour_key, normalize_time, number_or, parse_business_time, prefix, trim_control
from ledgerloom.operators.checks import ledger_gaps
from ledgerloom.operators.enrich import lookup
from ledgerloom.operators.incremental import committed_between, ledger_bounds
from ledgerloom.operators.records import decode_json, encode_json, field_count, parse_csv_text, parse_delimited, split_strict
from ledgerloom.plans.credit import APPLICATION_LOG, DECISION_LOG, FRAUD_LOG, SCORECARD_LOG
from ledgerloom.schemas import string_schema


def one_col(spark, values, name="c"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_hour_key_is_cut_not_parsed(spark):
    df = one_col(spark, ["07/19/2018 14:05:09", None, "", "N/A"])
    assert [r[0] for r in df.select(hour_key("c")).collect()] == ["2018071914", None, "", "N/"]


def test_business_time_is_strict(spark):
    df = one_col(spark, ["02/30/2024 00:00:00", "1/2/2024 3:04:05", " 03/04/2024 05:06:07", "07/19/2018 14:05:09"])
    got = [r[0] for r in df.select(parse_business_time("c")).collect()]
    assert got == [None, None, None, dt.datetime(2018, 7, 19, 14, 5, 9)]


def test_normalized_time_text(spark):
    df = one_col(spark, ["07/19/2018 14:05:09", "bad"])
    assert [r[0] for r in df.select(normalize_time("c")).collect()] == ["2018-07-19 14:05:09", None]


def test_number_with_default(spark):
    df = one_col(spark, ["3", " 2 ", "", "x", None, "2d"])
    assert [r[0] for r in df.select(number_or("c")).collect()] == [3.0, 2.0, 0.0, 0.0, 0.0, 0.0]


def test_prefix_without_padding(spark):
    df = one_col(spark, ["012345678", "123", None])
    assert [r[0] for r in df.select(prefix("c", 5)).collect()] == ["01234", "123", None]


def test_trim_strips_control_characters_like_the_jvm(spark):
    df = one_col(spark, ["  city \t\r", "\x00x\x1f", "a b"])
    assert [r[0] for r in df.select(trim_control("c")).collect()] == ["city", "x", "a b"]


def test_application_order_parses_times(spark):
    rows = [("k", "12/31/2023 23:00:00", "20240101000000", "p1"), ("k", "01/01/2024 01:00:00", "20240101000000", "p2")]
    df = spark.createDataFrame(rows, "cca_app_num string, row_updated string, file_commit_timestamp string, "
                                     "ing_primary_key string")
    assert APPLICATION_LOG.latest(df).first()["ing_primary_key"] == "p2"


def test_unparsable_first_key_sorts_last(spark):
    rows = [("k", "garbage", "20240101000000", "p1"), ("k", "01/01/2020 01:00:00", "20240101000000", "p2")]
    df = spark.createDataFrame(rows, "cca_app_num string, row_updated string, file_commit_timestamp string, "
                                     "ing_primary_key string")
    assert APPLICATION_LOG.latest(df).first()["ing_primary_key"] == "p2"


def test_sequence_number_compares_as_text(spark):
    cols = ["ccd_app_num", "ccd_seq_num", "ccd_timestamp", "row_created", "row_updated", "file_commit_timestamp"]
    rows = [("k", "9", None, None, None, None), ("k", "10", None, None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    assert DECISION_LOG.latest(df).first()["ccd_seq_num"] == "9"


def test_fraud_detail_orders_by_row_created(spark):
    rows = [("k", "A", "03/02/2024 00:00:00", "03/01/2024 00:00:00", None),
            ("k", "B", "03/01/2024 00:00:00", "03/05/2024 00:00:00", None)]
    df = spark.createDataFrame(rows, "app_num string, tag string, row_created string, row_updated string, "
                                     "file_commit_timestamp string")
    assert FRAUD_LOG.latest(df).first()["tag"] == "A"


def test_scorecard_falls_back_only_when_null(spark):
    rows = [("k", "A", "", "03/15/2024 00:00:00", None), ("k", "B", None, "02/15/2024 00:00:00", None)]
    df = spark.createDataFrame(rows, "app_num string, tag string, update_timestamp string, row_updated string, "
                                     "file_commit_timestamp string")
    assert SCORECARD_LOG.latest(df).first()["tag"] == "B"


def test_commit_range_is_half_open_in_whole_seconds(spark):
    lo, hi = dt.datetime(2024, 1, 2, 0, 0, 0), dt.datetime(2024, 1, 2, 6, 0, 0)
    df = one_col(spark, ["20240102000000", "20240102000001", "20240102060000", "20240102060001", "junk", None],
                 "file_commit_timestamp")
    got = [r[0] for r in committed_between(df, "file_commit_timestamp", lo, hi).collect()]
    assert got == ["20240102000001", "20240102060000"]


def test_ledger_bounds_count_distinct_runs(spark):
    t0, t1, t2 = (dt.datetime(2024, 1, 1, h) for h in (0, 6, 12))
    c1, c2 = dt.datetime(2024, 1, 1, 7), dt.datetime(2024, 1, 1, 13)
    ledger = spark.createDataFrame([(t0, t1, c1), (t0, t1, c1), (t1, t2, c2)],
                                   "file_commit_ts_min timestamp, file_commit_ts_max timestamp, create_ts timestamp")
    assert sorted(r[0] for r in ledger_bounds(ledger).collect()) == [t1, t2]
    assert ledger_gaps(ledger).count() == 0


def test_lookup_repeats_multiply_and_misses_give_null(spark):
    facts = one_col(spark, ["A", "Z"], "code")
    dim = spark.createDataFrame([("A", "first"), ("A", "second")], "code string, descr string")
    got = sorted((r["code"], r["descr"]) for r in lookup(facts, dim, "code", "code", ["descr"]).collect())
    assert got == [("A", "first"), ("A", "second"), ("Z", None)]


def test_lenient_split_keeps_empty_and_ignores_quotes(spark):
    df = one_col(spark, ["a,,c", '"x,y",z'], "value")
    got = [tuple(r) for r in parse_delimited(df, ["f1", "f2", "f3", "f4"], ",").collect()]
    assert got == [("a", "", "c", None), ('"x', 'y"', "z", None)]


def test_strict_split_counts_like_a_jvm_split(spark):
    names = [f"f{i}" for i in range(22)]
    short = ",".join(["v"] * 21)
    empty_last = ",".join(["v"] * 21) + ","
    long = ",".join(["v"] * 23)
    df = one_col(spark, [short, empty_last, long, None], "value")
    good, bad = split_strict(df, names, ",")
    assert good.count() == 1 and len(good.first()) == 22
    assert sorted((r["fields"] is None, r["fields"]) for r in bad.collect()) == [(False, 21), (False, 21), (True, None)]
    counts = one_col(spark, ["a,b,,", "", ",,,", "a|b|\r"], "value")
    assert [r[0] for r in counts.select(field_count(F.col("value"), ",")).collect()] == [2, 0, 0, 1]


def test_pipe_split_trims_only_the_named_field(spark):
    df = one_col(spark, ["  a|b| c \r"], "value")
    got = parse_delimited(df, ["x", "y", "z"], "|", trim=["z"]).first()
    assert tuple(got) == ("  a", "b", "c")


def test_json_round_trip_keeps_null_and_empty(spark):
    df = spark.createDataFrame([("1", None, ""), ("2", "x", "y")], "k string, a string, b string")
    back = decode_json(encode_json(df, "k"), string_schema(["k", "a", "b"]))
    assert sorted(tuple(r) for r in back.collect()) == [("1", None, ""), ("2", "x", "y")]
    bad = decode_json(one_col(spark, ['{"k": "1"', "[1]", None], "value"), string_schema(["k"]))
    assert [r[0] for r in bad.collect()] == [None, None, None]


def test_micro_batch_sinks_keep_what_each_mode_promises(spark):
    from ledgerloom.session import run_database
    from ledgerloom.streaming.sinks import overwrite_partitions_batch, replace_table_batch

    db = run_database(spark, "sinks")
    by_city, whole = f"`{db}`.by_city", f"`{db}`.whole"
    city_handler = overwrite_partitions_batch(by_city, ["city"])
    whole_handler = replace_table_batch(whole)
    schema = "app string, city string"
    batches = [[("a", "X"), ("b", "Y")], [("c", "X")], []]
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, schema)
        city_handler(df, i)
        whole_handler(df, i)
    assert sorted(r["app"] for r in spark.table(by_city).collect()) == ["b", "c"]
    assert sorted(r["app"] for r in spark.table(whole).collect()) == ["c"]


def test_json_must_be_one_whole_object(spark):
    schema = T.StructType([T.StructField("a", T.StringType())])
    values = ['{"a":"1"}', ' {"a":"1"} ', '{"a":"1"} junk', '{"a":"1"}{"a":"2"}', '{"a":"1"},{"a":"2"}', "{'a':'1'}", '{"a":NaN}', "", None,
              "7", "[]", '{"a":"1"']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = {r.i: r.a for r in decode_json(df, schema, keep=["i"]).collect()}
    assert got == {i: "1" if i < 2 else None for i in range(len(values))}


def test_csv_quotes(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abc"])
    lines = ['"a\\",b,c', '"a""b",x,', '"x,y", z ,w']
    got = [tuple(r) for r in parse_csv_text(spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1), schema).collect()]
    assert got == [("a\\", "b", "c"), ('a"b', "x", None), ("x,y", " z ", "w")]
