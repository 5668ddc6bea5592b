"""Signals and figures for people outside the load team: fraud checkers, report readers and analysts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import parse_business_time, parse_commit_time, single_time, utc_literal
from ledgerloom.jobs import sqltext as q
from ledgerloom.operators.enrich import bounded_broadcast
from ledgerloom.operators.privacy import hide_in_groups
from ledgerloom.operators.ranges import match_time_range
from ledgerloom.operators.recent import earlier_rows
from ledgerloom.plans.credit import APPLICATION_LOG, DECISION_LOG, FRAUD_LOG
from ledgerloom.plans.fact import ChangeLog
from ledgerloom.session import freeze, use_utc
from ledgerloom.sources.tables import read_parquet_table

DAY_SECONDS = 24 * 3600


def application_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per application, how many others used its e-mail or IP address in the 24 hours before it.

    Many applications from one address within a day are a common sign of fraud.
    Those that share both addresses count once in ``same_either``.
    """
    use_utc(spark)
    log = replace(FRAUD_LOG, prefer=("create_timestamp", "email_address", "ip_address"))
    email, ip = F.coalesce(F.lower(F.trim("email_address")), F.lit("")), F.coalesce(F.trim("ip_address"), F.lit(""))
    details = (log.latest(read_parquet_table(spark, folder, "credit_app_fraud_dtl"), ["app_num", *log.prefer])
               .select("app_num", parse_business_time("create_timestamp").alias("created_at"), email.alias("email"), ip.alias("ip"))
               .where(F.col("created_at").isNotNull()).withColumn("at", F.unix_timestamp("created_at")))
    # An application is looked up by its e-mail address, its IP address and, if it has both, by the two together.
    pair = lambda a, b: F.struct(a.alias("email"), b.alias("ip"))
    none = F.lit("")
    ways = F.array(pair(F.col("email"), none), pair(none, F.col("ip")),
                   F.when((F.col("email") != "") & (F.col("ip") != ""), pair(F.col("email"), F.col("ip"))))
    ways = F.filter(ways, lambda w: w.isNotNull() & ((w["email"] != "") | (w["ip"] != "")))
    uses = freeze(details.select("app_num", "created_at", "at", F.explode_outer(ways).alias("way"))
                  .select("app_num", "created_at", "at", "way.*"))
    keys = ["email", "ip"]
    found = uses.join(earlier_rows(uses.where(F.col("email").isNotNull()), keys, "at", DAY_SECONDS), [*keys, "at"], "left")
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("earlier"))), F.lit(0))
    by_email, by_ip = F.col("ip") == "", F.col("email") == ""
    return (found.groupBy("app_num", "created_at")
            .agg(count(by_email).alias("same_email"), count(by_ip).alias("same_ip"), count(~by_email & ~by_ip).alias("both"))
            .select("app_num", "created_at", "same_email", "same_ip",
                    (F.col("same_email") + F.col("same_ip") - F.col("both")).alias("same_either")))


def _version(log: ChangeLog, **values: Column) -> Column:
    """A row as a struct whose greatest is the log's current version (NULL is the least)."""
    keys = [*[k.expr() for k in log.order], *[F.col(c) for c in log.prefer]]
    return F.struct(*[k.alias(f"key_{i}") for i, k in enumerate(keys)], *[c.alias(n) for n, c in values.items()])


def decision_figures_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """Decided and approved applications per application day as they were known after each load.

    Shows when the figures of a day have settled.  Both logs are read once:
    the newest versions that each load brought are carried forward per
    application, and only the changes between loads are added up.
    """
    use_utc(spark)
    commit, raw = parse_commit_time("file_commit_timestamp"), F.col("cca_timestamp")
    day = F.concat(F.substring(raw, 7, 4), F.substring(raw, 1, 2), F.substring(raw, 4, 2))
    applications = (read_parquet_table(spark, folder, "credit_application").where(raw.isNotNull())
                    .select(F.col("cca_app_num").alias("app"), commit.alias("at"), _version(APPLICATION_LOG, day=day).alias("version")))
    decisions = (read_parquet_table(spark, folder, "credit_decision")
                 .select(F.col("ccd_app_num").alias("app"), commit.alias("at"),
                         _version(DECISION_LOG, status=F.col("ccd_status")).alias("decision")))
    rows = applications.unionByName(decisions, allowMissingColumns=True).where(F.col("app").isNotNull() & F.col("at").isNotNull())
    first = single_time(rows.agg(F.min("at")))
    in_turn = Window.orderBy("loaded_to")
    loads = freeze(read_parquet_table(spark, folder, "load_ledger").select(F.col("file_commit_ts_max").alias("loaded_to"))
                   .where(F.col("loaded_to").isNotNull()).distinct()
                   .select("loaded_to", F.row_number().over(in_turn).alias("load"),
                           F.coalesce(F.lag("loaded_to").over(in_turn), utc_literal(first) - F.expr("INTERVAL 1 SECOND")).alias("after")))
    # Each row belongs to the first load that reaches its commit; rows after the last load belong to none.
    brought = (match_time_range(rows, F.col("at"), loads, "after", "loaded_to", "inner").groupBy("app", "load")
               .agg(F.max("version").alias("version"), F.max("decision").alias("decision")))
    by_load = Window.partitionBy("app").orderBy("load")
    known = (brought.select("load", F.lead("load").over(by_load).alias("until"),
                            F.max("version").over(by_load).alias("version"), F.max("decision").over(by_load).alias("decision"))
             .where(F.col("version").isNotNull() & F.col("decision").isNotNull()))
    change = lambda load, by: F.struct(load.alias("load"), F.lit(by).alias("by"))
    changes = (known.select(F.col("version.day").alias("app_day"), F.col("decision.status").eqNullSafe("APPR").cast("int").alias("good"),
                            F.explode(F.array(change(F.col("load"), 1), change(F.col("until"), -1))).alias("c"))
               .where(F.col("c.load").isNotNull()).groupBy("app_day", F.col("c.load").alias("load"))
               .agg(F.sum("c.by").alias("decided"), F.sum(F.col("c.by") * F.col("good")).alias("approved")))
    of_day = Window.partitionBy("app_day").orderBy("load")
    last = F.coalesce(F.lead("load").over(of_day) - 1, F.lit(loads.count()))
    figures = (changes.select("app_day", "load", last.alias("last"), F.sum("decided").over(of_day).alias("decided"),
                              F.sum("approved").over(of_day).alias("approved")).where(F.col("decided") > 0)
               .withColumn("load", F.explode(F.sequence("load", "last"))))
    return figures.join(bounded_broadcast(loads), "load").select("loaded_to", "app_day", "decided", "approved")


def anonymous_decision_extract(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Decided applications without personal data: each place is coarsened until ``k`` applications share it on a day.

    Holds no application number, name, address, contact or row id.
    Applications that stay rarer than that, even without a place, are withheld.
    """
    use_utc(spark)
    applications = APPLICATION_LOG.latest(read_parquet_table(spark, folder, "credit_application"),
                                          ["cca_app_num", "cca_timestamp", "cca_state", "cca_city"])
    decided = ["ccd_status", "ccd_credit_class_s"]
    decisions = replace(DECISION_LOG, prefer=tuple(decided)).latest(
        read_parquet_table(spark, folder, "credit_decision"), ["ccd_app_num", *decided])
    rows = (applications.join(decisions, F.col("cca_app_num") == F.col("ccd_app_num"))
            .select(parse_business_time("cca_timestamp").cast("date").alias("app_date"), "cca_state", "cca_city", *decided)
            .where(F.col("app_date").isNotNull()))
    return hide_in_groups(rows, "app_date", ["cca_state", "cca_city"], k)


# Reference SQL (DuckDB).

APPLICATION_VELOCITY_SQL = f"""
WITH a AS (SELECT app_num, {q.business_time("create_timestamp")} AS created_at,
                  nullif(lower(trim(email_address, ' ')), '') AS email, nullif(trim(ip_address, ' '), '') AS ip
           FROM ({q.latest("credit_app_fraud_dtl", "app_num", q.desc(
               q.business_time("row_created"), q.business_time("row_updated"), q.commit_time("file_commit_timestamp"),
               "create_timestamp", "email_address", "ip_address"), [])}) WHERE created_at IS NOT NULL),
     p AS (SELECT a.app_num, coalesce(a.email = b.email, FALSE) AS e, coalesce(a.ip = b.ip, FALSE) AS i
           FROM a JOIN a AS b ON b.created_at < a.created_at AND b.created_at >= a.created_at - INTERVAL 24 HOUR
             AND (a.email = b.email OR a.ip = b.ip)),
     n AS (SELECT app_num, count(*) FILTER (e) AS e, count(*) FILTER (i) AS i, count(*) AS n FROM p GROUP BY 1)
SELECT app_num, created_at, coalesce(e, 0) AS same_email, coalesce(i, 0) AS same_ip, coalesce(n, 0) AS same_either
FROM a LEFT JOIN n USING (app_num)
"""

DECISION_FIGURES_BY_LOAD_SQL = f"""
WITH l AS (SELECT DISTINCT {q.utc("file_commit_ts_max")} AS loaded_to FROM load_ledger),
     a AS (SELECT loaded_to, cca_app_num, {q.hour_key("cca_timestamp")} AS hour
           FROM l JOIN credit_application ON {q.commit_time("file_commit_timestamp")} <= loaded_to AND cca_timestamp IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY loaded_to, cca_app_num ORDER BY {q.APPLICATION_ORDER}) = 1),
     d AS (SELECT loaded_to, ccd_app_num, ccd_status
           FROM l JOIN credit_decision ON {q.commit_time("file_commit_timestamp")} <= loaded_to
           QUALIFY row_number() OVER (PARTITION BY loaded_to, ccd_app_num ORDER BY {q.DECISION_ORDER}) = 1)
SELECT a.loaded_to, substr(hour, 1, 8) AS app_day, count(*) AS decided, count(*) FILTER (ccd_status = 'APPR') AS approved
FROM a JOIN d ON a.loaded_to = d.loaded_to AND cca_app_num = ccd_app_num GROUP BY 1, 2
"""

ANONYMOUS_DECISION_EXTRACT_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS id, CAST({q.business_time("cca_timestamp")} AS DATE) AS app_date,
                  coalesce(cca_state, '') AS state, coalesce(cca_city, '') AS city, ccd_status, ccd_credit_class_s
           FROM ({q.latest("credit_application", "cca_app_num", q.APPLICATION_ORDER, [])})
           JOIN ({q.latest("credit_decision", "ccd_app_num", q.DECISION_ORDER + ", " + q.desc("ccd_credit_class_s"), [])})
             ON cca_app_num = ccd_app_num WHERE {q.business_time("cca_timestamp")} IS NOT NULL),
     r1 AS (SELECT * FROM c WHERE state <> '' AND city <> ''
            QUALIFY count(*) OVER (PARTITION BY app_date, state, city) >= 10),
     r2 AS (SELECT * FROM c WHERE state <> '' AND id NOT IN (SELECT id FROM r1)
            QUALIFY count(*) OVER (PARTITION BY app_date, state) >= 10),
     r3 AS (SELECT * FROM c WHERE id NOT IN (SELECT id FROM r1 UNION ALL SELECT id FROM r2)
            QUALIFY count(*) OVER (PARTITION BY app_date) >= 10)
SELECT app_date, state AS cca_state, city AS cca_city, ccd_status, ccd_credit_class_s FROM r1
UNION ALL SELECT app_date, state, NULL, ccd_status, ccd_credit_class_s FROM r2
UNION ALL SELECT app_date, NULL, NULL, ccd_status, ccd_credit_class_s FROM r3
"""
