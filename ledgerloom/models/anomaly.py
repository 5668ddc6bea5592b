"""Unsupervised anomaly scores over current fraud details and applications.

Each application gets robust z-scores of signals that review teams look at:
how many applications share its e-mail, IP address, address key or household
key, how far its row-created and row-updated times disagree, whether it names
an earlier duplicate, how low its blended score is, and how many phones it
asks for.  Medians and spreads come from ``percentile_approx`` (one pass, no
sort of the whole table); sharing counts come from grouped counts joined
back, so a widely shared address is counted, never collected, and the few
values shared by many applications are joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import number_or, parse_business_time
from ledgerloom.operators.enrich import join_counted
from ledgerloom.session import freeze


def _shared(details: DataFrame, value, name: str, total: int) -> DataFrame:
    keyed = details.select("app_num", value.alias("__v")).where(F.col("__v").isNotNull() & (F.col("__v") != ""))
    counts = keyed.groupBy("__v").agg(F.count(F.lit(1)).alias(name)).withColumn("__rows", F.col(name))
    return join_counted(keyed, counts, "__v", "__rows", total).select("app_num", name)


def signals(details: DataFrame, apps: DataFrame) -> DataFrame:
    """One row per application number with the raw anomaly signals."""
    details = freeze(details)
    total = details.count()
    base = details.select(
        "app_num",
        F.abs(F.unix_timestamp(parse_business_time("row_updated"))
              - F.unix_timestamp(parse_business_time("row_created"))).cast("double").alias("audit_gap_sec"),
        F.when(F.length(F.trim(F.col("orig_app_for_dup"))) > 0, 1.0).otherwise(0.0).alias("names_duplicate"),
        (F.lit(1000.0) - number_or("blended_score_app", 1000.0)).alias("score_shortfall"),
    )
    for value, name in ((F.lower(F.trim(F.col("email_address"))), "shared_email"),
                        (F.trim(F.col("ip_address")), "shared_ip"),
                        (F.col("connexus_address_key"), "shared_address"),
                        (F.col("connexus_household_key"), "shared_household")):
        base = base.join(_shared(details, value, name, total), "app_num", "left")
    phones = apps.select(F.col("cca_app_num").alias("app_num"), number_or("cca_num_of_phones").alias("phones"))
    return base.join(phones, "app_num", "left").fillna(0.0).fillna(0)


SIGNALS = ["audit_gap_sec", "names_duplicate", "score_shortfall", "shared_email", "shared_ip", "shared_address",
           "shared_household", "phones"]


def anomaly_scores(sig: DataFrame) -> DataFrame:
    """Sum of positive robust z-scores per application, with the strongest signal named."""
    stats = sig.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.5, 0.75, 0.25], 1000).alias(c)
                      for c in SIGNALS]).first()
    parts = []
    for c in SIGNALS:
        med, q3, q1 = stats[c]
        spread = max((q3 or 0.0) - (q1 or 0.0), 1.0)
        parts.append(F.greatest(F.lit(0.0), (F.col(c).cast("double") - F.lit(med or 0.0)) / F.lit(spread)).alias(c))
    z = sig.select("app_num", *parts)
    strongest = F.expr("array_max(array(" + ", ".join(f"struct(`{c}` AS z, '{c}' AS s)" for c in SIGNALS) + ")).s")
    return z.select("app_num", sum((F.col(c) for c in SIGNALS), F.lit(0.0)).alias("anomaly_score"),
                    strongest.alias("top_signal"))
