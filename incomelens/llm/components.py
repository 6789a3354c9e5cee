"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incomelens.sources.locations import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``, for ``links`` with columns ``a, b``.

    In every turn a node takes the smallest component among its neighbours and then that component's own.
    Chains shrink at least by half each time, so the number of turns grows with the logarithm of their
    length. Each turn is written, which keeps plans short and survives lost executors.
    """
    both = checkpoint(links.select("a", "b").union(links.select("b", "a")).distinct())
    nearest = both.groupBy("a").agg(F.min("b").alias("b"))
    state = checkpoint(nearest.select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = both.join(state, both["b"] == state["node"]).groupBy("a").agg(F.min("component").alias("near"))
        taken = state.join(near, state["node"] == near["a"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("new")
        )
        onward = state.select(F.col("node").alias("at"), F.col("component").alias("onward"))
        moved = taken.join(onward, taken["new"] == onward["at"]).select(
            "node", F.least("new", "onward").alias("component"), (F.least("new", "onward") < F.col("old")).alias("moved")
        )
        state = checkpoint(moved)
        if state.where("moved").isEmpty():
            return state.select("node", "component")
