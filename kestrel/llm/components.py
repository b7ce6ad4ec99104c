"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kestrel.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for each id in ``edges`` (a, b), where root is the smallest id reachable.

    Each round hooks the larger neighbours of every id, then the smaller ones, to the smallest
    id around it. Edges are only ever replaced by edges, so no round is larger than the input;
    a few rounds do, since the distance to the root shrinks by a factor each time.
    """
    links = stored(_tidy(edges.select("a", "b")), "links")
    before, now = None, _checksum(links)
    while now != before:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        before, now = now, _checksum(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _tidy(edges: DataFrame) -> DataFrame:
    """Edges once each, from the larger to the smaller id."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hook the larger (or else the smaller) neighbours of each id to its smallest neighbour."""
    ways = links.union(links.select("b", "a")) if larger else links
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = ways.join(least, "a")
    if larger:
        return _tidy(joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _tidy(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")))
