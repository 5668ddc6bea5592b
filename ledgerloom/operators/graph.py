"""Graph operators on DataFrames: link-chain roots and connected components.

Both are iterative joins.  Each round is a distributed join and aggregation;
the state is checkpointed to the session's checkpoint folder every round, so
lineage stays short and a lost executor recomputes one round only.  The
driver sees one count per round, never the data.

* ``resolve_links`` follows ``node → next`` links to the first node without a
  link, by pointer doubling (O(log longest chain) rounds).  Paths that run into
  a cycle end at the smallest node of that cycle.
* ``connected_components`` labels every node with the smallest node id of its
  component by star contraction (O(log² n) rounds, few in practice).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import join_counted
from ledgerloom.session import freeze


def _double_to_terminal(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pointer doubling towards nodes without a link.

    Returns ``(resolved, unresolved)``: resolved rows are (node, root, hops);
    unresolved nodes lead into a cycle and are returned as (node, next).
    """
    linked = links.select(F.col("node").alias("__n")).distinct()
    state = (links.join(linked, F.col("next") == F.col("__n"), "left")
             .select("node", F.col("next").alias("ptr"), F.lit(1).cast("long").alias("dist"),
                     F.col("__n").isNull().alias("done")))
    state = freeze(state)
    while True:
        open_ = state.where(~F.col("done"))
        hop = state.select(F.col("node").alias("__n"), F.col("ptr").alias("__p"), F.col("dist").alias("__d"),
                           F.col("done").alias("__done"))
        stepped = (open_.join(hop, F.col("ptr") == F.col("__n"), "inner")
                   .select("node", F.col("__p").alias("ptr"), (F.col("dist") + F.col("__d")).alias("dist"),
                           F.col("__done").alias("done")))
        new_state = freeze(state.where(F.col("done")).unionByName(stepped))
        newly_done = new_state.where("done").count() - state.where("done").count()
        state = new_state
        if newly_done == 0:
            break
    resolved = state.where("done").select("node", F.col("ptr").alias("root"), F.col("dist").alias("hops"))
    unresolved = links.join(state.where(~F.col("done")).select("node"), "node", "left_semi")
    return resolved, unresolved


def _cycle_roots(links: DataFrame) -> DataFrame:
    """For nodes that lead into a cycle: (node, root) with root the smallest node of that cycle."""
    n = links.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))))
    state = freeze(links.select("node", F.col("next").alias("ptr"), F.col("node").alias("low")))
    for _ in range(rounds):
        hop = state.select(F.col("node").alias("__n"), F.col("ptr").alias("__p"), F.col("low").alias("__low"))
        state = freeze(state.join(hop, F.col("ptr") == F.col("__n"), "inner")
                        .select("node", F.col("__p").alias("ptr"), F.least("low", "__low").alias("low")))
    # After 2**rounds >= n steps every pointer is on its cycle, and that node's window covers the cycle.
    lows = state.select(F.col("node").alias("__n"), F.col("low").alias("root"))
    return state.join(lows, F.col("ptr") == F.col("__n"), "inner").select("node", "root")


def resolve_links(links: DataFrame) -> DataFrame:
    """(node, root, hops) for every node with a link, following ``node → next`` (one link per node)."""
    resolved, cyclic = _double_to_terminal(links.select("node", "next"))
    if cyclic.isEmpty():
        return resolved
    roots = _cycle_roots(cyclic).select("root").distinct()
    # Cutting each cycle at its smallest node makes that node the end of every path into the cycle.
    cut = cyclic.join(roots.withColumnRenamed("root", "node"), "node", "left_anti")
    into_roots, _ = _double_to_terminal(cut)
    at_roots = roots.select(F.col("root").alias("node"), "root", F.lit(0).cast("long").alias("hops"))
    return resolved.unionByName(into_roots).unionByName(at_roots)


def _lows(edges: DataFrame) -> DataFrame:
    """(src, low, rows): the smallest node that each source links to (itself included) and its edge count."""
    return (edges.groupBy("src").agg(F.min("dst").alias("low"), F.count(F.lit(1)).alias("rows"))
            .select("src", F.least("src", "low").alias("low"), "rows"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst): component = smallest id.

    Star contraction: each round first links every node's larger neighbours to
    the smallest node it knows, then does the same for its smaller ones, until
    every node links straight to the smallest of its component.  A node that
    holds a large share of all edges is joined by broadcast, not as one shuffle
    key.  Edges with a NULL end are ignored; a self-link names a component.
    """
    edges = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    links = freeze(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    alone = links.where(F.col("src") == F.col("dst")).select("src")
    links, before = links.where(F.col("src") != F.col("dst")), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = (join_counted(both, _lows(both), "src", "rows", 2 * state[0])
                  .where(F.col("dst") > F.col("src"))
                  .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        larger = freeze(larger)
        lows = _lows(larger)
        smaller = (join_counted(larger, lows, "src", "rows", larger.count())
                   .where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst")))
        links = freeze(smaller.unionByName(lows.select("src", F.col("low").alias("dst"))).distinct())
    roots = links.select(F.col("dst").alias("src")).unionByName(alone.join(links, "src", "left_anti")).distinct()
    return (links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(roots.select(F.col("src").alias("node"), F.col("src").alias("component"))))
