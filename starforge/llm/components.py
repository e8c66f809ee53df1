"""Connected components of a link table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.common import stored


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node to the least node around it."""
    both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(least, "u").filter("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))


def _to_least_parent(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    parents = down.join(least, "u").filter("v != m").select(F.col("m").alias("a"), F.col("v").alias("b"))
    return parents.union(least.select(F.col("m").alias("a"), F.col("u").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node it can reach.

    ``links`` has the columns ``a`` and ``b`` of one ordered type, without nulls.
    Returns ``node`` and ``root`` for the nodes that have a link to another one;
    an empty link table gives an empty result.  The links are drawn towards the
    least node in rounds, each stored in the shared checkpoint folder, until a
    round changes nothing; the count of rounds grows with the logarithm of the
    longest path, and no node's links are ever gathered in one place.
    """
    state = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return state.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
                state.select("a", "a").distinct()
            )
        mark = now
        state = stored(_to_least_parent(_to_least_neighbour(state).distinct()).distinct())
