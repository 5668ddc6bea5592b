"""Streaming sources: topic subscriptions and file-backed message feeds.

A Kafka subscription (by topic list or by a pattern that must match the whole
topic name) yields the standard envelope.  Where no broker is available, a
folder of Parquet files holding the same envelope columns is streamed with
Spark's file source: each new file is read once, and ``max_files_per_trigger``
bounds a micro-batch the way ``maxOffsetsPerTrigger`` does for a topic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import as_utc, single_time, utc_literal
from ledgerloom.schemas import ENVELOPE_SCHEMA, LANDED_LINES_SCHEMA
from ledgerloom.sources.tables import read_if_exists


def topic_source_options(servers: str, topics: Sequence[str] | None = None, pattern: str | None = None,
                         start: str = "earliest", max_per_trigger: int | None = None) -> dict[str, str]:
    """Connector options of a subscription, by topic list or by whole-name pattern."""
    options = {"kafka.bootstrap.servers": servers, "startingOffsets": start}
    if pattern is not None:
        options["subscribePattern"] = pattern
    else:
        options["subscribe"] = ",".join(topics or [])
    if max_per_trigger is not None:
        options["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return options


def read_topics(spark: SparkSession, servers: str, topics: Sequence[str] | None = None,
                pattern: str | None = None, start: str = "earliest",
                max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics by list or by whole-name pattern (needs the Kafka connector)."""
    options = topic_source_options(servers, topics, pattern, start, max_per_trigger)
    return spark.readStream.format("kafka").options(**options).load().select("topic", "partition", "offset", "key", "value", "timestamp")


def _landing_path(folder: str, name: str | None) -> str:
    """Where a stream looks for files: in ``folder``, or in its tables whose names match ``name``.

    A table is one file or a folder of parts.  Spark takes both only from a
    pattern, hence the braces.
    """
    return f"{folder.rstrip('/')}/{{{name}}}" if name else folder


def read_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
              max_files_per_trigger: int | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Stream envelope rows from Parquet files landing in ``folder``.

    ``file_glob`` names the files, or folders of files, to read there.
    ``since`` (UTC) skips the backlog: only files modified from then on are
    read (compared through the file-metadata column).
    """
    r = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = r.load(_landing_path(folder, file_glob))
    if since is not None:
        df = df.where(F.col("_metadata.file_modification_time") >= utc_literal(since))
    return df.select(*ENVELOPE_SCHEMA.fieldNames())


def first_start(spark: SparkSession, checkpoint: str) -> dt.datetime:
    """When a query with this checkpoint first started (UTC).

    The time is noted beside the checkpoint, so that a resumed query also
    reads the files that landed while it was down.
    """
    path = f"{checkpoint}-started"
    started = single_time(read_if_exists(spark, path, "started timestamp").agg(F.min("started")))
    if started is None:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(as_utc(started),)], "started timestamp").write.mode("append").parquet(path)
    return started


def select_topics(df: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Keep messages of the listed topics, or of topics whose whole name matches ``pattern``."""
    if pattern is not None:
        return df.where(F.col("topic").rlike(f"^(?:{pattern})$"))
    return df.where(F.col("topic").isin(list(topics or [])))


def stage_feed(df: DataFrame, folder: str, max_records_per_file: int) -> str:
    """Write envelope rows as Parquet files of at most ``max_records_per_file`` rows.

    Streaming the folder with one file per trigger then gives micro-batches
    no larger than the cap, as a rate-limited topic subscription would.
    """
    # Range partitioning keeps offsets in order and splits a hot topic partition across tasks.
    (df.select(*ENVELOPE_SCHEMA.fieldNames())
     .repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.option("maxRecordsPerFile", str(max_records_per_file)).parquet(folder))
    return folder


def stage_shares(df: DataFrame, folder: str, max_records_per_file: int, shares: int) -> list[str]:
    """Write envelope rows as ``stage_feed`` does, dealt to ``shares`` subfolders; return their names.

    Blocks of consecutive offsets go to the shares in turn, so that streams
    over them have about the same work.  A share may stay empty, without a folder.
    """
    turn = F.pmod(F.floor(F.col("offset") / max_records_per_file) + F.col("partition"), F.lit(shares))
    order = ["share", "topic", "partition", "offset"]
    (df.select(*ENVELOPE_SCHEMA.fieldNames(), F.coalesce(turn, F.lit(0)).cast("int").alias("share"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .write.option("maxRecordsPerFile", str(max_records_per_file)).partitionBy("share").parquet(folder))
    return [f"share={i}" for i in range(shares)]


def read_landed_lines(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream rows of a landed-lines table (file_name, line_no, line, file_modified)."""
    r = spark.readStream.schema(LANDED_LINES_SCHEMA).format("parquet")
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(_landing_path(folder, file_glob))


def read_csv_stream(spark: SparkSession, folder: str, schema, sep: str = ",", header: bool = False,
                    quote: str | None = '"', max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream delimited text files under a fixed schema (never inferred).

    ``quote=None`` turns quoting off, so quote characters are ordinary.
    """
    r = (spark.readStream.schema(schema).option("sep", sep).option("header", str(header).lower())
         .option("quote", "\u0000" if quote is None else quote))
    if quote is not None:
        r = r.option("escape", quote)
    if max_files_per_trigger is not None:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.csv(folder)
