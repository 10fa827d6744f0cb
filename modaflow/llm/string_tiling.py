"""Benchmark decontamination by greedy string tiling."""
from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, map_rows, ngram_hashes, signed

#: Slots of the filter that tells which seeds a benchmark can hold, whatever its size: 16 MB.
FILTER_SLOTS = 1 << 24


def tile_coverage(item: np.ndarray, text: np.ndarray, min_match: int) -> tuple[int, int]:
    """How many words of ``item`` tiles cover, and the number of tiles.

    Both arguments hold word hashes. The longest match of unmarked words is marked in both,
    again and again, until none has ``min_match`` words. Matches come from rolling hashes: equal
    windows that follow each other on a diagonal make up one match.
    """
    seeds, windows = ngram_hashes(item, min_match), ngram_hashes(text, min_match)
    order = np.argsort(seeds, kind="stable")
    low, high = (np.searchsorted(seeds, windows, side, sorter=order) for side in ("left", "right"))
    in_text = np.repeat(np.arange(len(windows)), high - low)
    if not len(in_text):
        return 0, 0
    shift = np.arange(len(in_text)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    in_item = order[np.repeat(low, high - low) + shift]
    by_diagonal = np.lexsort((in_item, in_text - in_item))
    a, b = in_item[by_diagonal], in_text[by_diagonal]
    new = np.concatenate([[True], (np.diff(a) != 1) | (np.diff(b) != 1)])
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(a))) + min_match - 1
    queue = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, a[starts], b[starts])]
    heapq.heapify(queue)
    item_marks, text_marks, tiles = np.zeros(len(item), bool), np.zeros(len(text), bool), 0
    while queue and not item_marks.all():
        length, i, j = heapq.heappop(queue)
        taken = item_marks[i:i - length] | text_marks[j:j - length]
        if not taken.any():
            item_marks[i:i - length] = text_marks[j:j - length] = True
            tiles += 1
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]]).astype(np.int8)))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= min_match:
                heapq.heappush(queue, (-int(end - start), i + int(start), j + int(start)))
    return int(item_marks.sum()), tiles


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = 5, min_coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item it contains, in whatever order its parts stand.

    ``benchmark`` has ``item_id`` and ``text``. Words are compared in lower case. Returns ``doc_id``, ``text_hash``
    (``xxhash64`` of the text, as ids can be null or repeat), ``item_id``, ``coverage`` (the share of the item's words that tiles of at least ``min_match`` words
    cover) and ``n_tiles``, for pairs with at least ``min_coverage``. Null and empty texts and items under
    ``min_match`` words match nothing. Equal documents give equal rows only once; rows of one ``item_id`` with
    different texts are items of their own.

    Phrases that very many documents have don't lead to an item: its most frequent seeds are left out of the search as long as
    they couldn't reach ``min_coverage`` by themselves. A leak thus always has one of the others, and no pair is lost.
    """
    items = stored(map_rows(benchmark.select("item_id", "text").distinct(), lambda rows: _item_seeds(rows, min_match),
                            "item_id long, item_words array<long>, seeds array<long>"))
    slots = items.select(F.explode("seeds").alias("seed")).select(F.pmod("seed", F.lit(FILTER_SLOTS)).alias("slot")).distinct()
    filled = np.zeros(FILTER_SLOTS, bool)
    filled[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    broadcast = docs.sparkSession.sparkContext.broadcast(np.packbits(filled, bitorder="little"))

    def with_seeds(rows: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": [], "text_hash": [], "words": [], "found": []}
        for doc_id, text_hash, text in zip(*(rows[name].to_pylist() for name in ("doc_id", "text_hash", "text"))):
            words = _word_hashes(text)
            seeds = ngram_hashes(words, min_match)
            slot = (seeds % np.uint64(FILTER_SLOTS)).astype(np.int64)
            seeds = seeds[(broadcast.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1]
            if len(seeds):
                for name, value in (("doc_id", doc_id), ("text_hash", text_hash), ("words", signed(words)), ("found", signed(np.unique(seeds)))):
                    out[name].append(value)
        return out

    suspects = stored(map_rows(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), with_seeds,
                               "doc_id long, text_hash long, words array<long>, found array<long>")
                      .withColumn("key", F.xxhash64("doc_id", "text_hash")))
    frequency = suspects.select(F.explode("found").alias("seed")).groupBy("seed").agg(F.count("*").alias("n"))
    keyed = items.withColumn("key", F.xxhash64("item_id", "item_words"))
    found = (keyed.select("key", F.explode("seeds").alias("seed")).join(frequency, "seed")
             .groupBy("key").agg(F.collect_list(F.struct("n", "seed")).alias("found")))
    item_seeds = map_rows(keyed.join(found, "key").select("item_id", F.xxhash64("item_words").alias("item"), "item_words", "found"),
                          lambda rows: _telling_seeds(rows, min_match, min_coverage), "item_id long, item long, seed long")
    pairs = (suspects.select("key", F.explode("found").alias("seed")).join(item_seeds, "seed")
             .select("key", "item_id", "item").distinct())
    pairs = pairs.join(items.select(F.col("item_id").alias("_id"), "item_words", F.xxhash64("item_words").alias("_item")),
                       F.col("item_id").eqNullSafe(F.col("_id")) & (F.col("item") == F.col("_item")))
    pairs = pairs.join(suspects.dropDuplicates(["key"]).select("key", "doc_id", "text_hash", "words"), "key")

    def cover(rows: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"doc_id": [], "text_hash": [], "item_id": [], "coverage": [], "n_tiles": []}
        for doc_id, text_hash, item_id, item, words in zip(*(column.to_pylist() for column in rows.columns)):
            item = np.array(item, np.int64).view(np.uint64)
            covered, tiles = tile_coverage(item, np.array(words, np.int64).view(np.uint64), min_match)
            for name, value in zip(out, (doc_id, text_hash, item_id, covered / len(item), tiles)):
                out[name].append(value)
        return out

    return (map_rows(pairs.select("doc_id", "text_hash", "item_id", "item_words", "words"), cover,
                     "doc_id long, text_hash long, item_id long, coverage double, n_tiles long", slice_rows=64)
            .where(F.col("coverage") >= min_coverage))


def _word_hashes(text: str | None) -> np.ndarray:
    return hash_words((text or "").lower().encode("utf-8", "replace").split())


def telling_seeds(item: np.ndarray, found: dict[int, int], min_match: int, min_coverage: float) -> list[int]:
    """Seeds of an item of which every text that covers ``min_coverage`` of it has one, without the most frequent ones.

    ``found`` tells how many texts hold each seed, by signed hash; the others are in none.
    """
    places: dict[int, list[int]] = {}
    for at, seed in enumerate(signed(ngram_hashes(item, min_match)).tolist()):
        if seed in found:
            places.setdefault(seed, []).append(at)
    by_frequency = sorted(places, key=lambda seed: (-found[seed], seed))
    covered = np.zeros(len(item), bool)
    for left_out, seed in enumerate(by_frequency):
        for at in places[seed]:
            covered[at:at + min_match] = True
        if covered.sum() / len(item) >= min_coverage:
            return by_frequency[left_out:]
    return []


def _telling_seeds(rows: pa.RecordBatch, min_match: int, min_coverage: float) -> dict:
    out: dict[str, list] = {"item_id": [], "item": [], "seed": []}
    for item_id, item, words, found in zip(*(rows[name].to_pylist() for name in ("item_id", "item", "item_words", "found"))):
        seeds = telling_seeds(np.array(words, np.int64).view(np.uint64), {row["seed"]: row["n"] for row in found}, min_match, min_coverage)
        out["item_id"] += [item_id] * len(seeds)
        out["item"] += [item] * len(seeds)
        out["seed"] += seeds
    return out


def _item_seeds(rows: pa.RecordBatch, min_match: int) -> dict:
    words = [_word_hashes(text) for text in rows["text"].to_pylist()]
    return {"item_id": rows["item_id"], "item_words": [signed(w) for w in words],
            "seeds": [signed(np.unique(ngram_hashes(w, min_match))) for w in words]}
