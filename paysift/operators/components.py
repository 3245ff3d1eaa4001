"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id that has a link.

    ``links`` has two columns of one type, ``a`` and ``b``; the result has one row
    per linked id, ``node`` and ``component``. Loops and repeated links are
    allowed, and no links give no rows.

    Every round hangs each node's larger neighbours on its smallest one, then
    does the same with the smaller neighbours, until every component is a star
    around its smallest id. The rounds needed grow with the logarithm of the
    longest path. Only the minimum per node is grouped, so a node with very many
    links is summed up before the shuffle and split in the join.
    """
    edges = stored(links.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    mark = _mark(edges)
    while True:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, mark = mark, _mark(edges)
        if mark == before:
            return edges.selectExpr("a AS node", "b AS component").union(
                edges.selectExpr("b AS node", "b AS component").distinct())


def _mark(edges: DataFrame):
    """A count and a sum that differ when the set of links does."""
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.selectExpr("b AS a", "a AS b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").selectExpr("b AS a", "least AS b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").filter("b <> least").selectExpr("b AS a", "least AS b")
    return moved.union(least).distinct()
