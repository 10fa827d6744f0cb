"""Hard negatives for contrastive training, by best-first search in packed R-trees of vectors.

Scores are integer inner products, so results are exact and the same on every machine. The vectors are
cut into shards, each searched with its own tree; every anchor visits all shards.
"""
from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modaflow.llm.byte_bpe import id_lists
from modaflow.llm.storage import stored

_SHARD_ROWS = 65_536
_SMALL_SHARD_ROWS = 1_024
_LEAF_ROWS = 512
_FANOUT = 8
_EXACT_FLOAT = 2 ** 53
_EVERYTHING = (-math.inf, math.inf)

_PAIRS = "array<struct<id:bigint,score:bigint>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


class VectorTree:
    """R-tree over the rows of an integer matrix, packed by sort-tile-recursive order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = _tile_order(vectors, np.arange(len(ids)), 0)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.reach = int(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.floats = self.vectors.astype(np.float64)
        starts = np.arange(0, len(ids), _LEAF_ROWS)
        self.levels = [(np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), _FANOUT)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def best(self, query: np.ndarray, wanted: np.ndarray, windows: list[tuple[float, float]], count: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, the ``count`` best ``(score, id)`` of the ``wanted`` rows in it, ties by smaller id.

        Boxes are visited in the order of the highest score they allow. A box goes unread if for no window its scores can
        lie inside and reach the last of the best found so far.
        """
        exact = self.reach * int(np.abs(query).max(initial=0)) < _EXACT_FLOAT
        vectors, query = (self.floats, query.astype(np.float64)) if exact else (self.vectors, query)
        rising, falling = np.maximum(query, 0), np.minimum(query, 0)
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        needed = [low for low, _ in windows]
        queue = [(-math.inf, -math.inf, len(self.levels) - 1, 0)]
        while queue:
            top, bottom, level, box = heapq.heappop(queue)
            if not any(-top >= need and bottom <= high for need, (_, high) in zip(needed, windows)):
                continue
            if level:
                first = box * _FANOUT
                low, high = (side[first:first + _FANOUT] for side in self.levels[level - 1])
                tops, bottoms = high @ rising + low @ falling, low @ rising + high @ falling
                for i, (top, bottom) in enumerate(zip(tops.tolist(), bottoms.tolist())):
                    heapq.heappush(queue, (-top, bottom, level - 1, first + i))
                continue
            rows = slice(box * _LEAF_ROWS, (box + 1) * _LEAF_ROWS)
            scores = vectors[rows] @ query
            for i, (_, high) in enumerate(windows):
                hits = np.flatnonzero(wanted[rows] & (scores >= needed[i]) & (scores <= high))
                if len(hits):
                    new = zip((-scores[hits]).astype(np.int64).tolist(), self.ids[rows][hits].tolist())
                    found[i] = heapq.nsmallest(count, [*found[i], *new])
                    if len(found[i]) == count:
                        needed[i] = -found[i][-1][0]
        return [[(-score, row) for score, row in best] for best in found]


def _tile_order(vectors: np.ndarray, rows: np.ndarray, axis: int) -> np.ndarray:
    """Order of the rows in which each run of ``_LEAF_ROWS`` lies close together: sorted by one coordinate, cut
    into slabs, and each slab by the next one."""
    pages = math.ceil(len(rows) / _LEAF_ROWS)
    if pages <= 1 or axis == vectors.shape[1]:
        return rows
    rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
    slabs = math.ceil(round(pages ** (1 / (vectors.shape[1] - axis)), 9))
    size = _LEAF_ROWS * math.ceil(pages / slabs)
    return np.concatenate([_tile_order(vectors, rows[at:at + size], axis + 1) for at in range(0, len(rows), size)])


def _integers(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < math.inf))


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """Rows that resemble an anchor, but less than its positives do and with another label.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is a condition on ``vec_id``. Each component ``x``
    counts as ``floor(scale * x)``, and a score is the inner product with the anchor. An anchor's positives
    are its ``positives`` best other rows of the same label. For each of them the result has the ``negatives`` best rows of
    other labels that score between ``lowest`` and ``highest`` per cent of the positive. Higher scores come first,
    ties by smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``. Rows without id,
    label or vector, or with a null, infinite or NaN component, take no part. Of rows with equal ids one counts, the
    smallest by label and vector. Of two vectors of different length the shorter one is filled with zeros. Other columns
    are ignored. An empty table gives an empty result. Scores must fit into 64 bits.
    """
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("vector")))
    rows = rows.select("vec_id", F.struct("label", _integers(F.col("vector"), scale).alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    # The first cut of the tree: each shard is a slab of the first coordinate.
    rows = rows.repartitionByRange(_shard_count(vectors), F.get("vector", F.lit(0)), "vec_id")
    rows = stored(rows.withColumn("shard", F.spark_partition_id()))
    asked = rows.where(anchors).select("vec_id", "label", "vector")

    same = _search(rows, asked.withColumn("pairs", F.lit(None).cast(_PAIRS)), positives, lowest, highest)
    same = _best(same, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("pairs"))
    other = _search(rows, stored(asked.join(same, "vec_id")), negatives, lowest, highest)
    return _best(other, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def _shard_count(vectors: DataFrame) -> int:
    """Shards of a bounded size, but on small tables enough of them to occupy the cluster."""
    rows = vectors.count()
    return max(1, -(-rows // _SHARD_ROWS), min(vectors.sparkSession.sparkContext.defaultParallelism, rows // _SMALL_SHARD_ROWS))


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best rows of all shards for each key, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search(rows: DataFrame, asked: DataFrame, count: int, lowest: int, highest: int) -> DataFrame:
    """Best rows of every shard for each anchor: of its own label, or, once it has ``pairs``, of other labels in the
    window that each of its positives sets."""
    shards = (rows.agg(F.max("shard")).first()[0] or 0) + 1
    visits = asked.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"), *asked.columns)
    indexed = rows.select("shard", F.lit(False).alias("asks"), "vec_id", "label", "vector", F.lit(None).cast(_PAIRS).alias("pairs"))
    together = indexed.unionByName(visits).repartitionById(shards, "shard").sortWithinPartitions("asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = [], None
        for batch in batches:
            known = batch.num_rows - (batch.column("asks").true_count)
            if known:
                held.append(_arrays(batch.slice(0, known)))
            if known == batch.num_rows or not held:
                continue
            if tree is None:
                width = max(part[2].shape[1] for part in held)
                tree = VectorTree(*(np.concatenate(parts) for parts in zip(
                    *((ids, labels, _widened(vectors, width)) for ids, labels, vectors in held))))
            yield _answers(tree, batch.slice(known), count, lowest, highest)

    return together.mapInArrow(run, _FOUND)


def _answers(tree: VectorTree, asked: pa.RecordBatch, count: int, lowest: int, highest: int) -> pa.RecordBatch:
    out = []
    width = tree.vectors.shape[1]
    for anchor, label, query, pairs in zip(*_arrays(asked), asked.column("pairs").to_pylist()):
        query = _widened(query[None, :width], width)[0]
        if pairs is None:
            wanted = (tree.labels == label) & (tree.ids != anchor)
            out += [(anchor, None, None, row, score) for score, row in tree.best(query, wanted, [_EVERYTHING], count)[0]]
            continue
        windows = [(-(-lowest * pair["score"] // 100), highest * pair["score"] // 100) for pair in pairs]
        for pair, best in zip(pairs, tree.best(query, tree.labels != label, windows, count)):
            out += [(anchor, pair["id"], pair["score"], row, score) for score, row in best]
    columns = zip(*out) if out else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      ["anchor_id", "positive_id", "positive_score", "found_id", "score"])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and the matrix of vectors, short ones filled with zeros."""
    vectors = id_lists(batch.column("vector"))
    width = max(map(len, vectors))
    if min(map(len, vectors)) == width:
        matrix = np.concatenate(vectors).reshape(len(vectors), width)
    else:
        matrix = np.concatenate([_widened(vector[None], width) for vector in vectors])
    return batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), matrix


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
