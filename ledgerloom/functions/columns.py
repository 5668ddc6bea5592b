"""Scalar column functions used across the fact build and the ingest jobs."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import BUSINESS_TIME_FORMAT, COMMIT_TIME_FORMAT, NORMALIZED_TIME_FORMAT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """The same moment with its zone attached; times without one are UTC, whatever the machine's zone."""
    return value.replace(tzinfo=dt.timezone.utc) if value is not None and value.tzinfo is None else value


def utc_literal(value: dt.datetime | None) -> Column:
    """A timestamp literal of a UTC time."""
    return F.lit(as_utc(value)).cast("timestamp")


def single_time(df: DataFrame) -> dt.datetime | None:
    """The timestamp in the only row and column of ``df`` as a UTC time without a zone."""
    micros = df.select(F.unix_micros(df.columns[0])).first()[0]
    return None if micros is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def parse_time(c, fmt: str) -> Column:
    """Strictly parse text in ``fmt`` to a timestamp (session zone, UTC); NULL on failure.

    Unpadded fields, impossible dates, surrounding blanks and other layouts
    all give NULL rather than an error.
    """
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_business_time(c) -> Column:
    """Business and row-audit times: ``MM/dd/yyyy HH:mm:ss``."""
    return parse_time(c, BUSINESS_TIME_FORMAT)


def parse_commit_time(c) -> Column:
    """File commit times: ``yyyyMMddHHmmss``."""
    return parse_time(c, COMMIT_TIME_FORMAT)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp."""
    return F.unix_timestamp(_col(ts))


def normalize_time(c, fmt: str = BUSINESS_TIME_FORMAT) -> Column:
    """Rewrite a time text as ``yyyy-MM-dd HH:mm:ss`` text; NULL if it does not parse."""
    return F.date_format(parse_time(c, fmt), NORMALIZED_TIME_FORMAT)


NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def number_or(c, default: float = 0.0) -> Column:
    """Text to double after trimming blanks; NULL, empty or non-numeric text become ``default``.

    Only plain decimal notation counts as numeric, so text such as ``2d`` or
    ``NaN`` falls back to the default.
    """
    t = F.trim(_col(c))
    return F.coalesce(F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")), F.lit(default))


def first_non_null(a, b) -> Column:
    return F.coalesce(_col(a), _col(b))


def prefix(c, n: int = 5) -> Column:
    """The first ``n`` characters, with no padding or validation."""
    return F.substring(_col(c), 1, n)


def hour_key(c) -> Column:
    """``yyyyMMddHH`` partition key cut from ``MM/dd/yyyy HH:mm:ss`` text without parsing.

    Joins the 1-based slices (7,4), (1,2), (4,2) and (12,2).  NULL text gives a
    NULL key; junk text gives a junk key; empty text gives an empty key.
    """
    c = _col(c)
    return F.concat(F.substring(c, 7, 4), F.substring(c, 1, 2), F.substring(c, 4, 2), F.substring(c, 12, 2))


def trim_control(c) -> Column:
    """Strip characters up to U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.regexp_replace(_col(c), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def split_element(c, sep: str, i: int) -> Column:
    """Split on a literal separator and take the 0-based element ``i`` (NULL past the end)."""
    return F.get(F.split(_col(c), re.escape(sep)), i)


def integer_text_value(c) -> Column:
    """The integer value of text made of optional sign and digits after trimming; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("decimal(38,0)"))
