"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a bigint, b bigint) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Each pass hangs the larger
    neighbours of every node, then the smaller ones, under the smallest neighbour, until
    each component is a star. The smallest neighbour is found by aggregation and joined
    back, so a node with very many links is never gathered in one task. Links with a
    null end and links of a node with itself say nothing.
    """
    current = stored(_ordered(links.select("a", "b")), "links")
    state = _state(current)
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = _hang(both, F.col("b") > F.col("a"))
        current = stored(_ordered(_hang(_ordered(spread), F.lit(True), keep_centre=True)), "links")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("b").alias("node"), F.col("a").alias("component"))


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, its smaller end as ``a``."""
    return links.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _hang(links: DataFrame, moved, keep_centre: bool = False) -> DataFrame:
    """Links of the ``moved`` neighbours of each node to the smallest of the node and its neighbours.

    With ``keep_centre`` the links run from a node ``b`` to its smaller neighbours ``a``,
    and the node itself is hung as well.
    """
    centre, other = ("b", "a") if keep_centre else ("a", "b")
    least = links.groupBy(F.col(centre).alias("centre")).agg(F.least(F.min(other), F.first(centre)).alias("least"))
    hung = links.where(moved).join(least, links[centre] == least["centre"]).select(F.col("least").alias("a"), F.col(other).alias("b"))
    return hung.unionAll(least.select(F.col("least").alias("a"), F.col("centre").alias("b"))) if keep_centre else hung


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
