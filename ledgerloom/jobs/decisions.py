"""Current decisions: which ones changed since the last load, and how well scores foretell them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import parse_business_time, parse_commit_time, utc_literal
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.incremental import last_load_bound
from ledgerloom.operators.records import encode_json
from ledgerloom.plans.credit import DECISION_LOG, SCORECARD_LOG
from ledgerloom.session import freeze, scratch_dir, use_utc
from ledgerloom.sources.tables import read_parquet_table

DECISIONS_TOPIC = "cca.decisions.changed"


def changed_decisions(decisions: DataFrame, new: Column) -> DataFrame:
    """Numbers whose current decision differs between all rows and those that are not ``new``.

    Both states come from one aggregation over the log, combined in the map
    tasks.  Only the status counts as a difference; a number without older
    rows is 'added'.
    """
    # Struct fields compare in turn, NULL lowest, which is the order of decisions.
    version = F.struct(*[k.expr().alias(f"key_{i}") for i, k in enumerate(DECISION_LOG.order)],
                       F.col("ccd_status").alias("status"),
                       parse_business_time("ccd_timestamp").alias("decided_at"))
    states = decisions.groupBy("ccd_app_num").agg(F.max(version).alias("now"),
                                                  F.max(F.when(~new, version)).alias("before"))
    added = F.col("before").isNull()
    return (states.where(added | ~F.col("before.status").eqNullSafe(F.col("now.status")))
            .select("ccd_app_num", F.when(added, "added").otherwise("changed").alias("change"),
                    F.col("before.status").alias("old_status"), F.col("now.status").alias("new_status"),
                    F.col("now.decided_at").alias("decided_at")))


def decision_change_feed(spark: SparkSession, folder: str,
                         publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Applications whose current decision changed since the last load, each also published as a message.

    ``publish`` takes the messages, keyed by application number with the row
    as JSON (for a broker: ``streaming.sinks.publish_rows``).  By default they
    land in a new feed folder.
    """
    use_utc(spark)
    lo = last_load_bound(read_parquet_table(spark, folder, "load_ledger"))
    commit = parse_commit_time("file_commit_timestamp")
    new = F.lit(True) if lo is None else F.coalesce(commit > utc_literal(lo), F.lit(False))
    changes = freeze(changed_decisions(read_parquet_table(spark, folder, "credit_decision"), new))
    messages = encode_json(changes, "ccd_app_num")
    if publish is not None:
        publish(messages)
    else:
        (messages.select(F.lit(DECISIONS_TOPIC).alias("topic"), "key", "value")
         .write.parquet(f"{scratch_dir(spark, 'decision-changes')}/topic"))
    return changes


def score_separation(scored: DataFrame) -> DataFrame:
    """Per model_name, how often an approved application outscores a declined one: (model_name, approved, declined, separation).

    ``scored`` is (model_name, score, approved) with scores as digits.  Counts
    per score, cumulated from the lowest, give the share of all pairs without
    forming one; equal scores count half.
    """
    # Without leading zeros, whole numbers of any length compare by length, then as text.
    digits = F.regexp_replace("score", "^0+(?=.)", "")
    counts = scored.groupBy("model_name", F.length(digits).alias("length"), digits.alias("digits")).agg(
        F.count(F.when(F.col("approved"), 1)).alias("approved"),
        F.count(F.when(~F.col("approved"), 1)).alias("declined"))
    lower = Window.partitionBy("model_name").orderBy("length", "digits").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("declined").over(lower), F.lit(0)) + F.col("declined") / 2
    pairs = F.col("approved").cast("double") * F.col("declined")
    return (counts.withColumn("won", F.col("approved") * beaten).groupBy("model_name")
            .agg(F.sum("approved").alias("approved"), F.sum("declined").alias("declined"), F.sum("won").alias("won"))
            .select("model_name", "approved", "declined", F.when(pairs > 0, F.col("won") / pairs).alias("separation")))


def score_model_separation(spark: SparkSession, folder: str) -> DataFrame:
    """How well each scoring model's current scores separate approved from declined applications.

    0.5 means no better than chance.  Applications count with a current
    decision 'APPR' or 'DECL' and a current score in plain digits.
    """
    use_utc(spark)
    log = replace(SCORECARD_LOG, prefer=("model_name", "final_score"))
    cards = log.latest(read_parquet_table(spark, folder, "scorecard"), ["app_num", "model_name", "final_score"])
    decisions = DECISION_LOG.latest(read_parquet_table(spark, folder, "credit_decision"), ["ccd_app_num", "ccd_status"])
    scored = (cards.where(F.col("final_score").rlike(r"\A[0-9]+\z"))
              .join(decisions.where(F.col("ccd_status").isin("APPR", "DECL")), F.col("app_num") == F.col("ccd_app_num")))
    return score_separation(scored.select("model_name", F.col("final_score").alias("score"),
                                          (F.col("ccd_status") == "APPR").alias("approved")))


# Reference SQL (DuckDB).

_NEW = (f"coalesce({q.commit_time('file_commit_timestamp')} > (SELECT max({q.utc('file_commit_ts_max')}) FROM load_ledger), "
        "(SELECT count(*) = 0 FROM load_ledger))")

DECISION_CHANGE_FEED_SQL = f"""
WITH o AS ({q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER, [], where=f"NOT {_NEW}")}),
     n AS ({q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER, [])})
SELECT n.ccd_app_num, CASE WHEN o.ccd_app_num IS NULL THEN 'added' ELSE 'changed' END AS change,
       o.ccd_status AS old_status, n.ccd_status AS new_status, {q.business_time("n.ccd_timestamp")} AS decided_at
FROM n LEFT JOIN o USING (ccd_app_num) WHERE o.ccd_app_num IS NULL OR o.ccd_status IS DISTINCT FROM n.ccd_status
"""

SCORE_MODEL_SEPARATION_SQL = f"""
WITH s AS ({q.latest("(SELECT *, coalesce(model_name, '') AS m FROM scorecard)", "app_num", q.desc(
    q.business_time("coalesce(update_timestamp, row_updated)"), q.commit_time("file_commit_timestamp"), "model_name", "final_score"), [])}),
     d AS ({q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER, [])}),
     x AS (SELECT model_name, CAST(final_score AS HUGEINT) AS score, ccd_status = 'APPR' AS good
           FROM s JOIN d ON app_num = ccd_app_num
           WHERE ccd_status IN ('APPR', 'DECL') AND regexp_full_match(final_score, '[0-9]+')),
     p AS (SELECT a.model_name, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS separation
           FROM x a JOIN x b ON a.model_name IS NOT DISTINCT FROM b.model_name AND a.good AND NOT b.good GROUP BY 1)
SELECT x.model_name, count(*) FILTER (good) AS approved, count(*) FILTER (NOT good) AS declined, any_value(separation) AS separation
FROM x LEFT JOIN p ON x.model_name IS NOT DISTINCT FROM p.model_name GROUP BY 1
"""
