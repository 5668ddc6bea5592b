"""Jobs over landed files: CSV and space-delimited application files, log files, keyed JSON relay.

Landed files are kept as a table of lines (``app_file_lines``: file name,
line number, line, modification time).  The streaming jobs read that table
with Spark's file source, so each newly landed table file is read once and
progress is checkpointed; files under ``landing/csv/`` are headerless CSV in
application wire order, files under ``landing/ssv/`` are space-delimited with
a header line, and ``landing/logs/`` holds free text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.jobs.streams import new_deployment
from ledgerloom.operators.records import decode_json, encode_json, parse_csv_text
from ledgerloom.schemas import APPLICATION_SCHEMA, SSV_FIELDS
from ledgerloom.session import run_database, use_utc
from ledgerloom.sinks.tables import save_new
from ledgerloom.sources.tables import read_landed_table, read_parquet_table
from ledgerloom.streaming.sinks import Deployment, land, trigger_options, write_topic
from ledgerloom.streaming.sources import read_feed, read_landed_lines

LINES = "app_file_lines.parquet"
CSV_DIR = "landing/csv/"
SSV_DIR = "landing/ssv/"
LOG_DIR = "landing/logs/"
RELAY_TOPIC = "cca.apps.json"


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed-lines table of ``folder`` as a stream."""
    use_utc(spark)
    return read_landed_lines(spark, folder, LINES)


def csv_rows(lines: DataFrame) -> DataFrame:
    """Non-empty lines of CSV files as the 41 application fields (quotes honoured, empty fields NULL)."""
    csv = lines.where(F.col("file_name").startswith(CSV_DIR) & (F.col("line") != ""))
    return parse_csv_text(csv, APPLICATION_SCHEMA)


def ssv_rows(lines: DataFrame) -> DataFrame:
    """Data lines of space-delimited files: split at every single blank, empty or missing fields NULL."""
    data = lines.where(F.col("file_name").startswith(SSV_DIR) & (F.col("line_no") != 0) & (F.col("line") != ""))
    parts = F.split(F.col("line"), " ", -1)
    return data.select(*[F.nullif(F.get(parts, i), F.lit("")).alias(n) for i, n in enumerate(SSV_FIELDS)])


def _append_to_table(spark: SparkSession, stream: DataFrame, to: Deployment) -> DataFrame | StreamingQuery:
    return land(stream.writeStream.outputMode("append"), to, lambda: read_landed_table(spark, to.target), table=to.target)


def csv_directory_stream(spark: SparkSession, folder: str,
                         deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Stream landed headerless CSV application files into an appended table under the fixed schema."""
    return _append_to_table(spark, csv_rows(landed_lines(spark, folder)),
                            deployment or new_deployment(spark, "csv", "landed_applications"))


def space_delimited_file_stream(spark: SparkSession, folder: str,
                                deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Stream landed space-delimited files (header line, quoting off) into an appended table."""
    return _append_to_table(spark, ssv_rows(landed_lines(spark, folder)),
                            deployment or new_deployment(spark, "ssv", "landed_ssv"))


def text_file_to_new_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Save landed log files as a new one-column table of lines; fails if the table exists."""
    lines = read_parquet_table(spark, folder, "app_file_lines")
    logs = lines.where(F.col("file_name").startswith(LOG_DIR)).select(F.col("line").alias("value"))
    name = table or f"`{run_database(spark, 'logs')}`.landed_log_lines"
    save_new(logs, name)
    return spark.table(name)


def _publish(spark: SparkSession, folder: str, to: Deployment) -> DataFrame | StreamingQuery:
    """Publish each landed CSV row to a file-backed topic, the folder ``to.target``, as (key, JSON value)."""
    messages = encode_json(csv_rows(landed_lines(spark, folder)), "cca_app_num")
    envelope = messages.select(
        F.lit(RELAY_TOPIC).alias("topic"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"), F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"), F.current_timestamp().alias("timestamp"))
    return land(envelope.writeStream.format("parquet").option("path", to.target), to,
                lambda: spark.read.schema(envelope.schema).parquet(to.target))


def csv_publish_keyed_json(spark: SparkSession, folder: str, deployment: Deployment | None = None,
                           servers: str | None = None) -> DataFrame | StreamingQuery:
    """Each landed CSV row as a message keyed by application number, valued by the row as JSON.

    Files published before under the deployment's checkpoint are not published
    again.  With ``servers`` the deployment's target is a topic of that broker,
    and the running query is returned.
    """
    to = deployment or new_deployment(spark, "publish")
    if servers is not None:
        return write_topic(encode_json(csv_rows(landed_lines(spark, folder)), "cca_app_num"), servers, to.target,
                           to.checkpoint, trigger_options(to.interval, not to.keep_running))
    published = _publish(spark, folder, to)
    if to.keep_running:
        return published
    return published.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def json_relay(spark: SparkSession, folder: str, deployment: Deployment | None = None) -> DataFrame | StreamingQuery:
    """Publish landed CSV rows as keyed JSON, consume them again and decode the 41 fields.

    Both halves keep their own progress: the messages lie in
    ``<target>-topic``, with the checkpoint ``<checkpoint>-topic``.
    """
    to = deployment or new_deployment(spark, "relay")
    topic = f"{to.target}-topic"
    _publish(spark, folder, Deployment(topic, f"{to.checkpoint}-topic"))
    consumed = decode_json(read_feed(spark, topic), APPLICATION_SCHEMA, keep=["timestamp"])
    return land(consumed.writeStream.format("parquet").option("path", to.target), to,
                lambda: spark.read.schema(consumed.schema).parquet(to.target))


# Reference SQL (DuckDB) where the parse is stated exactly.

SPACE_DELIMITED_SQL = ("SELECT " + ", ".join(f"nullif(string_split(line, ' ')[{i + 1}], '') AS {n}"
                                             for i, n in enumerate(SSV_FIELDS))
                       + f" FROM app_file_lines WHERE starts_with(file_name, '{SSV_DIR}') AND line_no <> 0 "
                         "AND line <> ''")

TEXT_FILE_TO_NEW_TABLE_SQL = f"SELECT line AS value FROM app_file_lines WHERE starts_with(file_name, '{LOG_DIR}')"
