"""Connected components of any size and length, by contracting a link table until no link is left."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``) that is linked to another one.

    ``component`` is the smallest node that links lead to. Links of a node to itself, null ends and repeated links
    change nothing.

    In each round every node joins the neighbour that comes first in a random order (itself, if it
    does), and links move to the nodes joined. That removes a good part of the nodes each time, so a chain of a million links takes
    some twenty rounds. A node with very many links is only ever a minimum over its links, which
    tasks combine before the shuffle, and one row on the unique side of a join.
    """
    rest = materialize(_distinct_links(links.select("a", "b")))
    rounds: list[DataFrame] = []
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", F.lit(len(rounds))), "b"))
        own = F.struct(F.xxhash64("a", F.lit(len(rounds))), F.col("a").alias("b"))
        joined = materialize(both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["b"].alias("into")))
        for end in ("a", "b"):
            rest = rest.join(joined, F.col(end) == F.col("node")).drop(end, "node").withColumnRenamed("into", end)
        rest = materialize(_distinct_links(rest))
        rounds.append(joined)
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("component")).limit(0)
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("into"), F.col("into").alias("end"))
        found = rounds.pop().join(later, "into", "left").select("node", F.coalesce("end", "into").alias("into"))
    smallest = found.groupBy("into").agg(F.min("node").alias("component"))
    return found.join(smallest, "into").select("node", "component")


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
