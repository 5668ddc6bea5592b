"""Record shaping shared by batch and streaming DataFrames.

Messages arrive as an envelope (topic, partition, offset, key, value,
timestamp) with binary key and value.  These functions turn values into named
columns and back, using only native expressions, so one plan serves a batch
table and a stream alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import trim_control


def decode_envelope(df: DataFrame, keep_metadata: bool = True) -> DataFrame:
    """Key and value as UTF-8 text (NULL stays NULL), with the message metadata."""
    key = F.col("key").cast("string").alias("key")
    value = F.col("value").cast("string").alias("value")
    if not keep_metadata:
        return df.select(value)
    return df.select(key, value, "topic", "partition", "offset", "timestamp")


def _parts(value: Column, sep: str) -> Column:
    return F.split(value, re.escape(sep), -1)


def field_count(value: Column, sep: str) -> Column:
    """Fields of a delimited text after discarding trailing empty fields; NULL for NULL.

    This is the count a JVM string split reports, and the strict parsers
    reject records that leave fewer fields than they need.
    """
    # \z is the very end of the text; $ would also match before a final line break.
    stripped = F.regexp_replace(value, f"(?:{re.escape(sep)})+\\z", "")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(stripped == "", F.lit(0)).otherwise(
        F.size(_parts(stripped, sep)))


def split_fields(value: Column, names: Sequence[str], sep: str, trim: Sequence[str] = ()) -> list[Column]:
    """Field ``i`` of the split (quotes mean nothing, empty kept as '') as column ``names[i]``.

    Fields past the end of the record are NULL and extra fields are ignored.
    Names in ``trim`` are stripped of characters up to U+0020 at both ends.
    """
    parts = _parts(value, sep)
    cols = []
    for i, n in enumerate(names):
        c = F.get(parts, i)
        if n in trim:
            c = trim_control(c)
        cols.append(c.alias(n))
    return cols


def parse_delimited(df: DataFrame, names: Sequence[str], sep: str = ",", value: str = "value",
                    keep: Sequence[str] = (), trim: Sequence[str] = ()) -> DataFrame:
    """Lenient parse: every row becomes ``names`` columns; a NULL value gives all NULLs."""
    v = F.col(value)
    return df.select(*keep, *split_fields(v, names, sep, trim))


def split_strict(df: DataFrame, names: Sequence[str], sep: str, value: str = "value",
                 keep: Sequence[str] = (), trim: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Strict parse: records with at least ``len(names)`` fields, and the rejected rest.

    Returns ``(parsed, rejected)``.  A record is rejected when its value is
    NULL or leaves fewer fields than needed once trailing empty fields are
    discarded; rejected rows keep their original columns plus ``fields``.
    """
    counted = df.withColumn("__fields", field_count(F.col(value), sep))
    ok = F.col("__fields") >= len(names)
    parsed = counted.where(ok).select(*keep, *split_fields(F.col(value), names, sep, trim))
    rejected = counted.where(~ok | F.col("__fields").isNull()).withColumnRenamed("__fields", "fields")
    return parsed, rejected


def require_fields(df: DataFrame, names: Sequence[str], sep: str, value: str = "value") -> DataFrame:
    """Strict parse that fails the query on a short or NULL record instead of setting it aside."""
    n = field_count(F.col(value), sep)
    checked = F.when(n.isNull() | (n < len(names)),
                     F.raise_error(F.lit(f"record has fewer than {len(names)} fields"))).otherwise(F.col(value))
    return df.select(*split_fields(checked, names, sep))


def encode_json(df: DataFrame, key: str) -> DataFrame:
    """One message per row: key = ``key`` as text, value = the whole row as a JSON object."""
    return df.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def json_object(value: Column, schema: T.StructType) -> Column:
    """The members of a JSON object under ``schema``, as a struct; NULL unless the text is one valid object."""
    # As the only element of an array, a value with anything after its object is invalid too.
    found = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def decode_json(df: DataFrame, schema: T.StructType, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON object under ``schema`` and flatten it; invalid JSON gives NULL fields.

    Member names match exactly (case matters); members not in the schema are
    ignored.
    """
    data = json_object(F.col(value).cast("string"), schema)
    return df.select(*[data[f.name].alias(f.name) for f in schema.fields], *keep)


def parse_csv_text(df: DataFrame, schema: T.StructType, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Parse CSV text lines under a fixed schema: quotes honoured (a doubled one stands for itself), empty fields NULL, nothing trimmed."""
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    data = F.from_csv(F.col(line), ddl,
                      {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                       "ignoreTrailingWhiteSpace": "false", "escape": '"'})
    return df.select(*[data[f.name].alias(f.name) for f in schema.fields], *keep)
