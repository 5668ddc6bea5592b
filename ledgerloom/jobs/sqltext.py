"""DuckDB expressions that state the library's conversions in SQL.

The reference SQL of each job is built from these snippets, so that tests can
run it over the same Parquet tables and compare it with the Spark result.
"""

from __future__ import annotations


def business_time(x: str) -> str:
    """Strict ``MM/dd/yyyy HH:mm:ss`` parse; NULL for any other text."""
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime({x}, '%m/%d/%Y %H:%M:%S') END)")


def commit_time(x: str) -> str:
    """Strict ``yyyyMMddHHmmss`` parse; NULL for any other text."""
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{14}}') THEN try_strptime({x}, '%Y%m%d%H%M%S') END)"


def hour_key(x: str) -> str:
    """``yyyyMMddHH`` cut from the raw text; NULL stays NULL."""
    return f"(substr({x}, 7, 4) || substr({x}, 1, 2) || substr({x}, 4, 2) || substr({x}, 12, 2))"


def utc(x: str) -> str:
    """A zoned timestamp as plain UTC wall time."""
    return f"timezone('UTC', {x})"


def desc(*exprs: str) -> str:
    return ", ".join(f"{e} DESC NULLS LAST" for e in exprs)


def asc(*exprs: str) -> str:
    return ", ".join(f"{e} ASC NULLS FIRST" for e in exprs)


def columns(names) -> str:
    return ", ".join(f'"{n}"' for n in names)


APPLICATION_ORDER = desc(business_time("row_updated"), commit_time("file_commit_timestamp"), "ing_primary_key")

DECISION_ORDER = desc("ccd_seq_num", business_time("ccd_timestamp"), business_time("row_created"),
                      business_time("row_updated"), commit_time("file_commit_timestamp"), "ccd_status")

FRAUD_ORDER = desc(business_time("row_created"), business_time("row_updated"), commit_time("file_commit_timestamp"),
                   "blended_score_app")

SCORECARD_ORDER = desc(business_time("coalesce(update_timestamp, row_updated)"),
                       commit_time("file_commit_timestamp"), "final_score")


def latest(table: str, key: str, order: str, tiebreak_columns, where: str = "TRUE") -> str:
    """Rows of ``table`` ranked first per ``key`` by ``order`` then every listed column."""
    tb = asc(*[f'"{c}"' for c in tiebreak_columns])
    return (f"SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}"
            f"{', ' + tb if tb else ''}) AS __rn FROM {table} WHERE {where}) WHERE __rn = 1")
