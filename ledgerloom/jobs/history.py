"""What was known when: application histories, and the evidence behind each decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import parse_business_time, parse_commit_time
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.timeline import HOT_ROWS, Timeline, in_force, validity
from ledgerloom.session import use_utc
from ledgerloom.sources.tables import read_parquet_table


def application_history(spark: SparkSession, folder: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Every application version once, with the time from which and until which it held.

    The state of an application at a moment is its version with
    ``valid_from <= moment`` and ``moment < valid_to`` or ``is_current``.
    """
    use_utc(spark)
    return validity(read_parquet_table(spark, folder, "credit_application"), "cca_app_num",
                    parse_business_time("row_updated"), parse_commit_time("file_commit_timestamp"),
                    "ing_primary_key", hot_rows)


def decision_evidence(spark: SparkSession, folder: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Each distinct decision with the application version and the scorecard that were in force when it was made.

    Nothing dated after a decision can change its row, so the result suits
    audits and the training of models without hindsight.
    """
    use_utc(spark)
    decisions = (read_parquet_table(spark, folder, "credit_decision").distinct()
                 .select("ccd_app_num", "ccd_seq_num", "ccd_status",
                         parse_business_time("ccd_timestamp").alias("decided_at"))
                 .where(F.col("decided_at").isNotNull()))
    commit = parse_commit_time("file_commit_timestamp")
    applications = Timeline(
        read_parquet_table(spark, folder, "credit_application"), "cca_app_num", parse_business_time("row_updated"),
        (commit, F.col("ing_primary_key")),
        {"ing_primary_key": F.col("ing_primary_key"), "cca_status": F.col("cca_status")})
    scored_at = parse_business_time(F.coalesce("update_timestamp", "row_updated"))
    scores = Timeline(
        read_parquet_table(spark, folder, "scorecard"), "app_num", scored_at, (commit, F.col("final_score")),
        {"scored_at": scored_at, "final_score": F.col("final_score")})
    return in_force(decisions, "ccd_app_num", "decided_at", [applications, scores], hot_rows)


# Reference SQL (DuckDB).

_VERSION_ORDER = q.asc(q.business_time("row_updated"), q.commit_time("file_commit_timestamp"), "ing_primary_key")

APPLICATION_HISTORY_SQL = f"""
SELECT *, {q.business_time("row_updated")} AS valid_from,
       lead({q.business_time("row_updated")}) OVER (PARTITION BY cca_app_num ORDER BY {_VERSION_ORDER}) AS valid_to,
       row_number() OVER (PARTITION BY cca_app_num ORDER BY {_VERSION_ORDER})
         = count(*) OVER (PARTITION BY cca_app_num) AS is_current
FROM (SELECT DISTINCT ON (ing_primary_key) * FROM credit_application)
"""

DECISION_EVIDENCE_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS id, ccd_app_num, ccd_seq_num, ccd_status, decided_at
           FROM (SELECT *, {q.business_time("ccd_timestamp")} AS decided_at FROM (SELECT DISTINCT * FROM credit_decision))
           WHERE decided_at IS NOT NULL),
     a AS (SELECT cca_app_num, ing_primary_key, cca_status, {q.business_time("row_updated")} AS t,
                  {q.commit_time("file_commit_timestamp")} AS c FROM credit_application),
     s AS (SELECT app_num, final_score, {q.business_time("coalesce(update_timestamp, row_updated)")} AS scored_at,
                  {q.commit_time("file_commit_timestamp")} AS c FROM scorecard),
     da AS (SELECT id, ing_primary_key, cca_status FROM d JOIN a ON ccd_app_num = cca_app_num AND t <= decided_at
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {q.desc("t", "c", "ing_primary_key")}) = 1),
     ds AS (SELECT id, scored_at, final_score FROM d JOIN s ON ccd_app_num = app_num AND scored_at <= decided_at
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY {q.desc("scored_at", "c", "final_score")}) = 1)
SELECT ccd_app_num, ccd_seq_num, ccd_status, decided_at, ing_primary_key, cca_status, scored_at, final_score
FROM d LEFT JOIN da USING (id) LEFT JOIN ds USING (id)
"""
