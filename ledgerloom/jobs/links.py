"""Link analysis over current fraud details: duplicate-application chains and shared-contact rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import join_counted
from ledgerloom.operators.graph import connected_components, resolve_links
from ledgerloom.plans.credit import FRAUD_LOG
from ledgerloom.session import checkpoint_root, use_utc
from ledgerloom.sources.tables import read_parquet_table


def current_fraud_details(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    checkpoint_root(spark)
    return FRAUD_LOG.latest(read_parquet_table(spark, folder, "credit_app_fraud_dtl"))


def duplicate_app_roots(spark: SparkSession, folder: str) -> DataFrame:
    """For each application whose current fraud detail names an earlier duplicate: its chain's root.

    Links run from ``app_num`` to the trimmed ``orig_app_for_dup``; a number
    without a current fraud detail (or with an empty link) ends a chain; a
    chain that runs into a cycle ends at the cycle's smallest number.
    """
    details = current_fraud_details(spark, folder)
    link = F.trim(F.col("orig_app_for_dup"))
    links = (details.where(link.isNotNull() & (link != ""))
             .select(F.col("app_num").alias("node"), link.alias("next")))
    return (resolve_links(links)
            .select(F.col("node").alias("app_num"), F.col("root").alias("root_app_num"),
                    F.col("hops").cast("int").alias("hops")))


def fraud_ring_components(spark: SparkSession, folder: str) -> DataFrame:
    """Applications grouped into rings that share an e-mail address or IP address, directly or transitively.

    Applications and contact values are nodes of one graph (an application is
    linked to its trimmed, case-folded e-mail and its trimmed IP address).
    Application ids sort before contact ids, so a component's smallest id is
    its smallest application number.
    """
    details = current_fraud_details(spark, folder)
    email = F.lower(F.trim(F.col("email_address")))
    ip = F.trim(F.col("ip_address"))
    app = F.concat(F.lit("0|"), F.col("app_num"))
    edges = (details.select(app.alias("src"), F.concat(F.lit("1|e|"), email).alias("dst")).where(email != "")
             .unionByName(details.select(app.alias("src"), F.concat(F.lit("1|i|"), ip).alias("dst"))
                          .where(ip != "")))
    comps = connected_components(edges.where(F.col("dst").isNotNull()))
    apps = (comps.where(F.col("node").startswith("0|"))
            .select(F.expr("substring(node, 3)").alias("app_num"),
                    F.expr("substring(component, 3)").alias("ring_id")))
    sizes = apps.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size")).where(F.col("ring_size") >= 2)
    return (join_counted(apps, sizes.withColumn("rows", F.col("ring_size")), "ring_id", "rows", apps.count())
            .select("app_num", "ring_id", "ring_size"))
