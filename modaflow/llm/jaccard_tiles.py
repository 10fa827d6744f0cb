"""Exact join of documents on the Jaccard similarity of their word shingles.

Two sets can only be this similar if one of the rarest shingles of one is also among the rarest
of the other. How many to look at follows from the number that one may have and the other lack.
A text whose own words make up more than that links with nothing, whatever passages it shares.
Sets that share such a rare shingle, directly or through others, form a cluster. A cluster is compared in
tiles of sets of about one size: bitmap signatures bound each overlap from above, and only
pairs that can still link are intersected.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.components import connected_components
from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, lower_words, map_rows, mix, ngram_hashes, signed, sorted_groups

#: Shingles that one side of a tile holds on average, 8 bytes each.
TILE_SHINGLES = 300_000


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one shingle."""
    hashes = hash_words(lower_words(text))
    if 0 < len(hashes) < words:
        return ngram_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(ngram_hashes(hashes, words))


def may_miss(size, percent: int):
    """One more than the shingles that a set of ``size`` can have and a linked set lacks."""
    return size + 1 + -percent * size // 100


def rare_shingles(docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """Shingles of each set, at least one of which is shared by every set that links with it.

    A set lacks fewer than ``m = may_miss(size)`` of a linked set's shingles. So among the ``2 * m - 1`` with the
    smallest hashes of each, they have at least ``common`` in common, the smaller set's ``m``. Of those, ordered
    from the rarest, each set can leave out the last ``common - 1``. Shingles that occur once cannot link and
    are not returned, so a set with fewer than ``common`` others has none.
    Columns: ``node`` and ``part``, the shingle.
    """
    def spread(rows: pa.RecordBatch) -> dict:
        sets = [s for s in (shingle_set(text, words) for text in rows["text"].to_pylist()) if len(s)]
        first = [s[:2 * may_miss(len(s), percent) - 1] for s in sets]
        return {"part": signed(np.concatenate([np.zeros(0, np.uint64), *first])),
                "node": np.repeat(np.array([_set_id(s)[0] for s in sets], np.int64), [len(f) for f in first])}

    shingles = map_rows(docs.select("text"), spread, "part long, node long", slice_rows=128)
    repeated = shingles.groupBy("part").agg(F.count("*").alias("n")).where("n > 1")
    known = (shingles.join(repeated.hint("merge"), "part").groupBy("node")
             .agg(F.array_sort(F.collect_set(F.struct("n", "part"))).alias("known")).join(nodes.select("node", "common"), "node"))
    places = (F.size("known") - F.col("common") + 1).cast("int")
    return (known.where(places > 0)
            .select("node", F.explode(F.slice("known", F.lit(1), places)["part"]).alias("part")))


def linked_sets(nodes: list[int], sets: list[np.ndarray], percent: int, sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links between ``sets`` do.

    With two different values in ``sides``, only pairs across them are compared. A pair whose
    ends are already connected is skipped.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, nodes, sides = [sets[i] for i in order], [nodes[i] for i in order], sides[order]
    sizes = np.array([len(s) for s in sets], np.int64)
    bits = 1 << int(np.clip(int(sizes[-1]) * 4, 256, 1 << 17) - 1).bit_length()
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for i, shingles in enumerate(sets):
        at = (shingles >> np.uint64(20)) & np.uint64(bits - 1)
        np.bitwise_or.at(maps[i], (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    maps = maps.view(np.uint64)
    across, root, links = bool((sides != sides[0]).any()), np.arange(len(sets)), []
    for i in range(1, len(sets)):
        start = int(np.searchsorted(sizes[:i] * 100, percent * sizes[i]))
        near = np.arange(start, i)
        near = near[root[start:i] != root[i]]
        if across:
            near = near[sides[near] != sides[i]]
        for block in range(0, len(near), 4096):
            some = near[block:block + 4096]
            only_i = np.bitwise_count(maps[i] & ~maps[some]).sum(axis=1, dtype=np.int64)
            only_j = np.bitwise_count(maps[some] & ~maps[i]).sum(axis=1, dtype=np.int64)
            bound = np.minimum(sizes[i] - only_i, sizes[some] - only_j)
            for j in some[bound * (100 + percent) >= percent * (sizes[i] + sizes[some])][::-1]:
                if root[i] == root[j]:
                    continue
                places = np.searchsorted(sets[i], sets[j])
                places[places == sizes[i]] = 0
                common = int((sets[i][places] == sets[j]).sum())
                if common * (100 + percent) >= percent * int(sizes[i] + sizes[j]):
                    links.append((nodes[i], nodes[j]))
                    root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups the documents whose shingle sets are at least ``percent`` per cent similar.

    A document's set holds its distinct runs of ``words`` words, with A-Z in lower case; a shorter
    text is one shingle. Returns one row per row of ``docs`` with ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links reach from it, ``group``, a hash that the same
    documents share, and ``text_hash``, Spark's ``xxhash64`` of the text. Null ids count as larger
    than all others. A text without words has no set, links with nothing and keeps its own id.

    Equal sets are one node throughout, so copies cost nothing more. No link between different
    sets is lost; shingles and sets are told apart by 64-bit hashes.
    """
    sets = stored(map_rows(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
                           lambda rows: _signed_sets(rows, words, percent),
                           "doc_id long, text_hash long, n_shingles long, common long, node long"))
    nodes = stored(sets.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("common").alias("common")))
    shared = rare_shingles(docs, nodes, words, percent).repartition("part").sortWithinPartitions("part", "node").mapInArrow(_to_first, "a long, b long")
    clusters = stored(connected_components(shared).withColumnRenamed("root", "cluster")
                      .join(nodes.select("node", "first_id", "size"), "node"))
    tiled = _tiles(clusters, percent)
    texts = docs.select(F.col("doc_id").alias("_doc"), "text").join(
        tiled.hint("merge"), F.col("_doc").eqNullSafe(F.col("first_id"))).select("node", "text", "side", F.explode("tiles").alias("tile"))
    links = (texts.repartition("tile").sortWithinPartitions("tile", "node")
             .mapInArrow(lambda batches: _compare(batches, words, percent), "a long, b long"))
    roots = connected_components(links).join(nodes.select("node", "first_id"), "node")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = nodes.select("node", "first_id").join(roots.select("node", "root"), "node", "left").join(smallest, "root", "left")
    linked = linked.select("node", F.coalesce("root", "node").alias("_group"),
                           F.coalesce("linked_id", "first_id").alias("_component"))
    return (sets.join(linked, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("_component", "doc_id").alias("component_id"),
                    F.coalesce("_group", F.xxhash64("doc_id", "text_hash")).alias("group"), "text_hash"))


def _set_id(shingles: np.ndarray) -> np.ndarray:
    return signed(mix(mix(shingles ^ np.uint64(0xD6E8FEB86659FD93)).sum(dtype=np.uint64, keepdims=True)
                      + np.uint64(len(shingles))))


def _signed_sets(rows: pa.RecordBatch, words: int, percent: int) -> dict:
    sets = [shingle_set(text, words) for text in rows["text"].to_pylist()]
    return {"doc_id": rows["doc_id"], "text_hash": rows["text_hash"], "n_shingles": [len(s) for s in sets],
            "common": [may_miss(-(-percent * len(s) // 100), percent) for s in sets],
            "node": [int(_set_id(s)[0]) if len(s) else None for s in sets]}


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every set with the first one that has the same part; rows come in order of parts."""
    last_part = last_first = None
    for batch in batches:
        nodes, parts = (batch[name].to_numpy(zero_copy_only=False) for name in ("node", "part"))
        if not len(parts):
            continue
        new = np.concatenate([[parts[0] != last_part], parts[1:] != parts[:-1]])
        starts = np.flatnonzero(new)
        at = np.searchsorted(starts, np.arange(len(parts)), side="right") - 1
        first = np.where(at >= 0, nodes[starts[np.maximum(at, 0)]] if len(starts) else 0, last_first or 0)
        last_part, last_first = parts[-1], first[-1]
        pairs = np.unique(np.stack([first, nodes])[:, first != nodes], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])


def _tiles(clusters: DataFrame, percent: int) -> DataFrame:
    """Adds ``tiles``, the comparisons a set takes part in, and ``side``, the tile it lies in.

    A small cluster is one tile. A large one is cut into bands of size, and those into tiles of
    about ``TILE_SHINGLES``; a tile is compared with itself, its band and the next band.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    clusters = clusters.withColumn("band", band)
    bands = clusters.groupBy("cluster", "band").agg(F.sum("size").alias("total"))
    bands = bands.groupBy("cluster").agg(
        F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct(
            "band", F.ceil(F.col("total") / TILE_SHINGLES).cast("int").alias("n")))).alias("splits"))
    rows = clusters.join(bands, "cluster")
    split = F.pmod("node", F.element_at("splits", F.col("band"))).cast("int")

    def with_band(shift: int):
        other = F.col("band") + shift
        count = F.coalesce(F.try_element_at("splits", other), F.lit(0))
        each = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        mine, theirs = F.struct(F.col("band").alias("b"), F.col("split").alias("s")), lambda s: F.struct(other.alias("b"), s.alias("s"))
        return F.transform(each, lambda s: F.xxhash64("cluster", F.least(mine, theirs(s)), F.greatest(mine, theirs(s))))

    whole = F.col("total") <= TILE_SHINGLES
    return (rows.withColumn("split", split)
            .withColumn("tiles", F.when(whole, F.array(F.xxhash64("cluster")))
                        .otherwise(F.concat(with_band(-1), with_band(0), with_band(1))))
            .withColumn("side", F.when(whole, F.lit(0).cast("long")).otherwise(F.xxhash64("band", "split")))
            .select("node", "first_id", "tiles", "side"))


def _compare(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for _, rows in sorted_groups(batches, "tile"):
        found: dict[int, tuple[np.ndarray, int]] = {}
        for node, text, side in zip(*(rows[name].to_pylist() for name in ("node", "text", "side"))):
            shingles = shingle_set(text, words)
            if len(shingles) and int(_set_id(shingles)[0]) == node:  # a repeated id may bring another text
                found[node] = shingles, side
        if len(found) > 1:
            links = linked_sets(list(found), [s for s, _ in found.values()], percent,
                                np.array([side for _, side in found.values()]))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*links)], names=["a", "b"])
