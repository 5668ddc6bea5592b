"""Reports over the fact and the change logs: cube, hourly volume, latency, rankings, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import sqltext as q
from ledgerloom.jobs.snapshots import FACT_FULL_BUILD_SQL, fact_full_build
from ledgerloom.operators.reports import cube_counts, integer_text_as_double, top_k
from ledgerloom.plans.credit import SCORECARD_LOG
from ledgerloom.schemas import SCORECARD_FIELDS
from ledgerloom.session import use_utc
from ledgerloom.sources.tables import read_parquet_table


def decision_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows and distinct applications by market, decision status and class, with all subtotals."""
    fact = fact_full_build(spark, folder)
    return cube_counts(fact, ["cca_market", "ccd_status", "ccd_credit_class_s"], "cca_app_num")


def hourly_decision_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per application hour: decided applications, approved applications and mean final score."""
    fact = fact_full_build(spark, folder)
    return fact.groupBy("app_ts_dt_hr").agg(
        F.countDistinct("cca_app_num").alias("applications"),
        F.countDistinct(F.when(F.col("ccd_status") == "APPR", F.col("cca_app_num"))).alias("approved"),
        F.avg(integer_text_as_double(F.col("final_score"))).alias("mean_final_score"),
    )


def decision_latency_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: decided applications and the mean and largest minutes from application to decision."""
    fact = fact_full_build(spark, folder)
    rows = (fact.where(F.col("cca_timestamp").isNotNull() & F.col("ccd_timestamp").isNotNull())
            .select("cca_app_num", "cca_market", "cca_timestamp", "ccd_timestamp").distinct()
            .withColumn("minutes", (F.unix_timestamp("ccd_timestamp") - F.unix_timestamp("cca_timestamp")) / 60.0))
    return rows.groupBy("cca_market").agg(F.count(F.lit(1)).alias("decided"),
                                          F.avg("minutes").alias("mean_minutes"),
                                          F.max("minutes").alias("max_minutes"))


def decision_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and application day: decided applications by current decision status and their share.

    Built on the full fact; ``share`` is the status's applications over all
    decided applications of that market and day (the statuses of a market-day
    sum to 1).  Applications without a parsable application time are left out.
    """
    fact = fact_full_build(spark, folder).where(F.col("cca_timestamp").isNotNull())
    per_status = (fact.groupBy("cca_market", F.to_date("cca_timestamp").alias("app_date"), "ccd_status")
                  .agg(F.countDistinct("cca_app_num").alias("applications")))
    totals = (fact.groupBy("cca_market", F.to_date("cca_timestamp").alias("app_date"))
              .agg(F.countDistinct("cca_app_num").alias("__decided")))
    return (per_status.join(totals, [per_status.cca_market.eqNullSafe(totals.cca_market),
                                     per_status.app_date == totals.app_date], "inner")
            .select(per_status.cca_market, per_status.app_date, "ccd_status", "applications",
                    (F.col("applications") / F.col("__decided")).alias("share")))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often applications move from one status to another: (previous, status) pairs over all versions.

    Exact repeated versions count once; the previous status is the one each
    version carries, so the table reads as a transition matrix.
    """
    apps = read_parquet_table(spark, folder, "credit_application").distinct()
    return (apps.groupBy(F.col("cca_previous").alias("from_status"), F.col("cca_status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("versions"), F.countDistinct("cca_app_num").alias("applications")))


def top_agents_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty agent codes that entered the most distinct applications."""
    apps = read_parquet_table(spark, folder, "credit_application")
    per_agent = (apps.where(F.col("cca_agent_code").isNotNull())
                 .groupBy("cca_agent_code").agg(F.countDistinct("cca_app_num").alias("applications")))
    return top_k(per_agent, "applications", "cca_agent_code", 20)


def most_revised_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The ten application numbers with the most distinct versions."""
    apps = read_parquet_table(spark, folder, "credit_application")
    versions = apps.distinct().groupBy("cca_app_num").agg(F.count(F.lit(1)).alias("versions"))
    return top_k(versions, "versions", "cca_app_num", 10)


def distinct_applications_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct application numbers per market (HyperLogLog++, relative error ``rsd``)."""
    apps = read_parquet_table(spark, folder, "credit_application")
    return apps.groupBy("cca_market").agg(
        F.approx_count_distinct("cca_app_num", rsd).cast("double").alias("applications"))


def final_score_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current final scores per scoring model."""
    use_utc(spark)
    cards = SCORECARD_LOG.latest(read_parquet_table(spark, folder, "scorecard"))
    scores = cards.select("model_name", integer_text_as_double(F.col("final_score")).alias("score"))
    q3 = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (scores.where(F.col("score").isNotNull()).groupBy("model_name").agg(q3.alias("__q"))
            .select("model_name", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                    F.col("__q")[2].alias("p99")))


# Reference SQL (DuckDB) for the exact reports.

_FACT = f"({FACT_FULL_BUILD_SQL})"

DECISION_CUBE_SQL = f"""
SELECT cca_market, ccd_status, ccd_credit_class_s,
       (grouping(cca_market) + 2 * grouping(ccd_status) + 4 * grouping(ccd_credit_class_s))::INTEGER AS level,
       count(*) AS rows, count(DISTINCT cca_app_num) AS applications
FROM {_FACT} GROUP BY CUBE (cca_market, ccd_status, ccd_credit_class_s)
"""

HOURLY_DECISION_VOLUME_SQL = f"""
SELECT app_ts_dt_hr, count(DISTINCT cca_app_num) AS applications,
       count(DISTINCT CASE WHEN ccd_status = 'APPR' THEN cca_app_num END) AS approved,
       avg(CASE WHEN regexp_full_match(trim(final_score), '[+-]?[0-9]+') THEN CAST(trim(final_score) AS DOUBLE) END)
           AS mean_final_score
FROM {_FACT} GROUP BY app_ts_dt_hr
"""

DECISION_LATENCY_BY_MARKET_SQL = f"""
SELECT cca_market, count(*) AS decided, avg(m) AS mean_minutes, max(m) AS max_minutes FROM (
  SELECT DISTINCT cca_app_num, cca_market, cca_timestamp, ccd_timestamp,
         (epoch(ccd_timestamp) - epoch(cca_timestamp)) / 60.0 AS m
  FROM {_FACT} WHERE cca_timestamp IS NOT NULL AND ccd_timestamp IS NOT NULL)
GROUP BY cca_market
"""

TOP_AGENTS_BY_VOLUME_SQL = """
SELECT cca_agent_code, applications, CAST(row_number() OVER (ORDER BY applications DESC, cca_agent_code) AS INTEGER)
       AS rank
FROM (SELECT cca_agent_code, count(DISTINCT cca_app_num) AS applications FROM credit_application
      WHERE cca_agent_code IS NOT NULL GROUP BY cca_agent_code)
ORDER BY applications DESC, cca_agent_code LIMIT 20
"""

MOST_REVISED_APPLICATIONS_SQL = """
SELECT cca_app_num, versions, CAST(row_number() OVER (ORDER BY versions DESC, cca_app_num) AS INTEGER) AS rank
FROM (SELECT cca_app_num, count(*) AS versions FROM (SELECT DISTINCT * FROM credit_application)
      GROUP BY cca_app_num)
ORDER BY versions DESC, cca_app_num LIMIT 10
"""

LATEST_SCORECARD_SQL = q.latest("scorecard", "app_num", q.SCORECARD_ORDER, SCORECARD_FIELDS)

STATUS_TRANSITION_COUNTS_SQL = """
SELECT cca_previous AS from_status, cca_status AS to_status, count(*) AS versions,
       count(DISTINCT cca_app_num) AS applications
FROM (SELECT DISTINCT * FROM credit_application) GROUP BY 1, 2
"""

DECISION_STATUS_MIX_SQL = f"""
WITH f AS (SELECT cca_market, CAST(cca_timestamp AS DATE) AS app_date, ccd_status, cca_app_num
           FROM {_FACT} WHERE cca_timestamp IS NOT NULL),
     s AS (SELECT cca_market, app_date, ccd_status, count(DISTINCT cca_app_num) AS applications
           FROM f GROUP BY ALL),
     t AS (SELECT cca_market, app_date, count(DISTINCT cca_app_num) AS decided FROM f GROUP BY ALL)
SELECT s.cca_market, s.app_date, s.ccd_status, s.applications, s.applications / t.decided AS share
FROM s JOIN t ON s.cca_market IS NOT DISTINCT FROM t.cca_market AND s.app_date = t.app_date
"""
