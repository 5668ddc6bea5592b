"""Table sinks: partitioned ORC tables, dynamic partition overwrite, replace, append.

Spark's ``insertInto(overwrite=True)`` ignores the writer option
``partitionOverwriteMode``; the session setting governs it.  The overwrite
helper therefore sets the session setting for the duration of one write and
restores it afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, name: str, schema_ddl: str, partition_by: Sequence[str],
                 fmt: str = "orc", options: dict | None = None) -> None:
    """Create a partitioned table if it is absent (ORC with Snappy for the fact)."""
    opts = ", ".join(f"'{k}' '{v}'" for k, v in (options or {}).items())
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}"
              + (f" OPTIONS ({opts})" if opts else "")
              + (f" PARTITIONED BY ({parts})" if parts else ""))


@contextmanager
def _dynamic_overwrite(spark: SparkSession):
    previous = spark.conf.get(_OVERWRITE_MODE, "static")
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE_MODE, previous)


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their rows.

    Columns bind by name in the target's order.  Rows are rebalanced by the
    partition columns first: each partition is written by few tasks, so it
    does not splinter into many small files, while adaptive execution splits
    an oversized partition (a hot hour) across several tasks.
    """
    spark = df.sparkSession
    cols = spark.table(target).columns
    out = df.select(*cols)
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    with _dynamic_overwrite(spark):
        out.write.insertInto(target, overwrite=True)


def replace_table(df: DataFrame, name: str, fmt: str | None = None) -> None:
    """Drop and recreate ``name`` from ``df``."""
    w = df.write.mode("overwrite")
    if fmt:
        w = w.format(fmt)
    w.saveAsTable(name)


def append(df: DataFrame, name: str) -> None:
    """Append rows to an existing table, binding columns by name."""
    cols = df.sparkSession.table(name).columns
    df.select(*cols).write.insertInto(name, overwrite=False)


def save_new(df: DataFrame, name: str, fmt: str | None = None) -> None:
    """Save a new table; fails, changing nothing, if the table exists."""
    w = df.write.mode("errorifexists")
    if fmt:
        w = w.format(fmt)
    w.saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a repeatable preview)."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
