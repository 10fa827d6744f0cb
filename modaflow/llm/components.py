"""Connected components of a link table, by alternating star contraction."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modaflow.llm.storage import stored

_LINKS_PER_FILE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that is linked with another.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root``, the smallest member of
    its component. Links of a node to itself and repeated links change nothing; an empty table
    gives an empty result.

    Each round links a node's larger neighbours, then its smaller ones, to the smallest node
    around it, until every node hangs on its root. Ids should be hashes, so that rounds stay few.
    """
    links = stored(links.where("a <> b"))
    state = None
    while state != (state := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 32))).first())):
        parts = max(links.sparkSession.sparkContext.defaultParallelism, state[0] // _LINKS_PER_FILE)
        links = stored(_link_smaller(_link_larger(links)).coalesce(parts))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def _with_smallest(links: DataFrame) -> DataFrame:
    """Distinct links with the smallest node among ``a`` and all that it links to; one shuffle serves both."""
    around = F.least("a", F.min("b").over(Window.partitionBy("a")))
    return links.repartition("a").distinct().withColumn("smallest", around)


def _pairs(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    structs = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))
    return links.select(F.explode(structs).alias("pair")).select("pair.*").where("a <> b")


def _link_larger(links: DataFrame) -> DataFrame:
    return _with_smallest(_pairs(links, ("a", "b"), ("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return _pairs(_with_smallest(down), ("a", "smallest"), ("b", "smallest"))
