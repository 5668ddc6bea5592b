"""URL filtering by rules, and by the words that host names and paths are made of.

Host names run words together.  A unigram model of the words on the pages and
in their paths splits each host label into its likeliest words (Viterbi), and
multinomial naive Bayes scores those words and the path's.  Its examples are
labelled hosts; a host without a label is a bad example if it has an unwanted
word in it, else a good one, so words that keep company with those count too.
Both classes are smoothed by how frequent a word is overall: one that is too
rare to tell speaks for neither.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import map_blocks
from ledgerloom.operators.enrich import join_counted
from ledgerloom.session import scratch_dir
from ledgerloom.sources.tables import read_parquet_table

#: (host, path prefix, verdict): a rule holds for its host and all subdomains.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
#: Words that mark a host as a bad example.
UNWANTED = {"ads", "bets", "casino", "pills", "porn", "spam", "viagra", "gambling", "warez", "loans"}
#: Host labels are no longer than this; what is longer is no host name and stays whole.
MAX_LABEL = 63
#: Weight of the overall word frequencies in each class, in words.
SMOOTHING = 10.0
#: What separates the words of a page: scripts, styles, comments, tags, character references and anything but letters.
#: An unclosed script or comment reaches to the end, so nothing is read twice.
BETWEEN_WORDS = r"(?s)<(script|style)\b(?:.*?</\1\s*>|.*)|<!--(?:.*?-->|.*)|<[^<>]*>|&#?\w+;|[^\p{L}<&]+|[<&]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_columns(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule, as text, and its verdict; NULL if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        rule, verdict = F.when(fits, name + prefix).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def segment(label: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words of a run-together label; unknown ones cost more per letter."""
    if len(label) > MAX_LABEL:
        return [label]
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(label) + 1):
        best.append(min((best[at][0] + costs.get(label[at:end], unknown + 3.0 * (end - at)), at)
                        for at in range(end)))
    words, end = [], len(label)
    while end:
        words.append(label[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def word_counts(pages: DataFrame, unwanted: list[str]) -> DataFrame:
    """(word, n) for all words of pages, paths and hyphenated hosts; unwanted words count once more, so none is unknown."""
    spelled = F.when(F.col("host").contains("-"), F.col("host")).otherwise("")
    words = pages.select(F.explode(F.concat(
        F.split(F.lower(F.coalesce("html", F.lit(""))), BETWEEN_WORDS),
        F.split(F.lower(F.concat_ws(" ", "path", spelled)), r"[^\p{L}]+"))).alias("word"))
    listed = pages.sparkSession.createDataFrame([(w,) for w in unwanted], "word string")
    return (words.where(F.col("word") != "").unionByName(listed)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def host_words(hosts: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """(host, words) for distinct hosts; the last label, the public suffix, is left out.

    Each host is split with the frequencies of just those words of ``counts``
    (word, n) that occur in it.  ``folder`` takes intermediate tables.
    """
    spark, hosts = hosts.sparkSession, hosts.select("host").distinct()
    total, least = counts.agg(F.sum("n"), F.min("n")).first()
    unknown = math.log((total or 1) / (least or 1)) + 1.0
    parts = F.regexp_extract_all(F.regexp_extract("host", r"(?s)^(.*)\.", 1), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))

    def pieces_of(part: Column) -> Column:
        every = F.flatten(F.transform(F.sequence(F.lit(1), F.length(part)), lambda at: F.transform(
            F.sequence(F.lit(1), F.length(part) - at + 1), lambda n: part.substr(at, n))))
        return F.when(F.length(part) <= MAX_LABEL, every).otherwise(F.array(part))

    pieces = hosts.select("host", F.explode(F.array_distinct(F.flatten(F.transform(parts, pieces_of)))).alias("word"))
    (pieces.groupBy("word").agg(F.count(F.lit(1)).alias("rows")).join(counts, "word")
     .select("word", "rows", F.log(F.lit(float(total or 1)) / F.col("n")).alias("cost")).write.parquet(f"{folder}/costs"))
    known = spark.read.parquet(f"{folder}/costs")
    costs = (join_counted(pieces, known, "word", "rows", known.agg(F.sum("rows")).first()[0] or 0)
             .groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("costs")))

    def run(block: pa.RecordBatch) -> dict:
        split = [[w for part in parts for w in segment(part, dict(costs or ()), unknown)]
                 for parts, costs in zip(block["parts"].to_pylist(), block["costs"].to_pylist())]
        return {"host": block["host"], "words": pa.array(split, pa.list_(pa.string()))}

    return map_blocks(hosts.join(costs, "host", "left").select("host", parts.alias("parts"), "costs"), run,
                      "host string, words array<string>", "host")


def judge(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, unwanted: set[str] | None = None,
          labelled: DataFrame | None = None) -> DataFrame:
    """Verdict on each page (page_id, url, html): (page_id, host, path, rule, verdict, score).

    ``labelled`` (host, unwanted) names hosts known to be unwanted (true) or
    not; of several labels true counts.  Only hosts without one are judged by the
    words in ``unwanted``.

    The longest fitting rule decides; otherwise ``score``, the log odds of a
    page being unwanted, blocks above zero.  Pages without a host and without
    known words score below zero as long as most hosts are wanted.  Every row
    gives one row; other columns are ignored.
    """
    rules, unwanted = RULES if rules is None else rules, sorted(UNWANTED if unwanted is None else unwanted)
    spark, folder = pages.sparkSession, scratch_dir(pages.sparkSession, "urls")
    host, path = url_parts(F.col("url").cast("string"))
    pages = pages.select(F.col("page_id").cast("long"), F.col("html").cast("string"), host.alias("host"), path.alias("path"))
    pages.groupBy("host").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")
    word_counts(pages, unwanted).write.parquet(f"{folder}/counts")
    host_words(hosts, spark.read.parquet(f"{folder}/counts"), folder).join(hosts, "host").write.parquet(f"{folder}/words")
    words, total = spark.read.parquet(f"{folder}/words"), pages.count()
    bad = F.arrays_overlap("words", F.array(*map(F.lit, unwanted))) if unwanted else F.lit(False)
    if labelled is not None:
        known = labelled.where(F.col("host").isNotNull()).groupBy("host").agg(F.max("unwanted").alias("unwanted"))
        words, bad = words.join(known, "host", "left"), F.coalesce("unwanted", bad)
    path_words = F.filter(F.split(F.lower("path"), r"[^\p{L}]+"), lambda w: w != "")
    # Pages of one host with the same path words are alike to the classifier.
    kinds = (join_counted(pages.select("host", path_words.alias("path_words")), words.select("host", "words", "n", bad.alias("bad")), "host", "n", total)
             .groupBy("host", "path_words").agg(F.count(F.lit(1)).alias("n"), F.first("bad").alias("bad"), F.first("words").alias("words")))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    seen = kinds.select("host", "path_words", "n", "bad", F.explode(F.concat("words", "path_words")).alias("word"))
    counts = seen.groupBy("word").agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad_n"),
                                      F.sum(F.when(~F.col("bad"), F.col("n")).otherwise(0)).alias("good_n"),
                                      F.count(F.lit(1)).alias("rows"))
    bad_sum, good_sum, rows = (x or 0 for x in counts.agg(F.sum("bad_n"), F.sum("good_n"), F.sum("rows")).first())
    overall = SMOOTHING * (F.col("bad_n") + F.col("good_n")) / float(max(bad_sum + good_sum, 1))
    odds = F.log((F.col("bad_n") + overall) / (bad_sum + SMOOTHING)) - F.log((F.col("good_n") + overall) / (good_sum + SMOOTHING))
    classes = kinds.agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)), F.sum("n")).first()
    prior = math.log(((classes[0] or 0) + 1) / ((classes[1] or 0) - (classes[0] or 0) + 1))
    scores = (join_counted(seen.select("host", "path_words", "word"), counts.select("word", "rows", odds.alias("odds")), "word", "rows", rows)
              .groupBy("host", "path_words").agg(F.sum("odds").alias("odds")))
    scored = kinds.select("host", "path_words", "n").join(scores, ["host", "path_words"], "left").select(
        "host", "path_words", "n", (F.coalesce("odds", F.lit(0.0)) + prior).alias("score"))
    keyed = scored.select(F.struct("host", "path_words").alias("kind"), "n", "score")
    rule, verdict = rule_columns(F.col("host"), F.col("path"), rules)
    return (join_counted(pages.select("page_id", "host", "path", F.struct("host", path_words.alias("path_words")).alias("kind")),
                         keyed, "kind", "n", total)
            .select("page_id", "host", "path", rule.alias("rule"),
                    F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every stored page by its URL."""
    return judge(read_parquet_table(spark, folder, "pages"))
