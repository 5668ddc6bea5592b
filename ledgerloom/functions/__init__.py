"""Column expressions: time parsing, hour keys, value conversions and splitting.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation.
"""

from ledgerloom.functions.columns import (
    as_utc,
    epoch_seconds,
    first_non_null,
    hour_key,
    integer_text_value,
    normalize_time,
    number_or,
    parse_business_time,
    parse_commit_time,
    parse_time,
    prefix,
    single_time,
    split_element,
    trim_control,
    utc_literal,
)

__all__ = [
    "as_utc", "epoch_seconds", "first_non_null", "hour_key", "integer_text_value", "normalize_time",
    "number_or", "parse_business_time", "parse_commit_time", "parse_time", "prefix",
    "single_time", "split_element", "trim_control", "utc_literal",
]
