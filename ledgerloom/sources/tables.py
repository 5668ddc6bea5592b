"""Batch sources: Parquet folders of named tables, catalog tables and text files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables of one folder into a name → DataFrame mapping."""
    return {n: read_parquet_table(spark, folder, n) for n in names}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in Spark's storage; other read errors are raised."""
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, or an empty table if there is none yet."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_landed_table(spark: SparkSession, name: str) -> DataFrame:
    """A table that a stream writes to; its session's changes are unknown to this one's file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Files as one row per line in a single ``value`` column."""
    return spark.read.text(path)
