"""Passages that documents share word by word or nearly so, by collinear chaining of common seeds."""
from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, lower_words, map_rows, mix, ngram_hashes, signed, sorted_groups

#: Words in a short and a long seed. Short ones find edited passages; a long one leads to a document
#: that has the whole stretch, where many documents hold parts of it.
SEED_WORDS = 5, 35
#: Of so many consecutive seeds of a length, the one with the smallest hash is kept.
SEED_WINDOW = 15
#: So many short seeds that follow a short one tell apart the passages it stands in.
FOLLOWING = 3
#: Cost of each word skipped in either text when matches are chained; a matched word gains 1.
GAP_COST = 0.25
#: Longest hole between two matches of a chain, in words.
MAX_GAP = 40
#: Documents are numbered by a hash. The first of every ``FIRST_SHARE`` tell which seeds are in very many documents.
FIRST_SHARE = 64
#: Most seeds that are told apart as frequent, 28 bytes each; and how many of those first documents hold one at least.
FREQUENT_SEEDS, FREQUENT_FROM = 100_000, 50


def picked_seeds(words: np.ndarray, min_words: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, seeds that any two texts pick alike where they agree for long enough, their places and surroundings.

    The surroundings of a long seed are the runs of ``min_words`` words in which it has the smallest hash, by place of the
    seed in the run, so each run is with one seed; those of a short one are the next short seeds. 0 stands for none. A text with fewer than ``SEED_WINDOW`` seeds of a
    length keeps one. A seed that repeats in a text with equal surroundings is taken at its first place.
    """
    picked, runs = [], ngram_hashes(words, min_words)
    for length in SEED_WORDS:
        seeds, width = ngram_hashes(words, length), FOLLOWING if length == SEED_WORDS[0] else max(min_words - length + 1, 1)
        if not len(seeds):
            picked.append((words[:0], np.zeros(0, np.int64), np.zeros((0, width), np.uint64)))
            continue
        windows = np.lib.stride_tricks.sliding_window_view(seeds, min(SEED_WINDOW, len(seeds)))
        places = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
        others, at = (seeds[places], np.arange(len(places))[:, None] + 1) if length == SEED_WORDS[0] else (runs, places[:, None] - width + 1)
        at = at + np.arange(width)
        inside = (at >= 0) & (at < len(others))
        if length != SEED_WORDS[0] and len(runs):
            smallest = np.arange(len(runs)) + np.lib.stride_tricks.sliding_window_view(seeds, width).argmin(axis=1)
            inside &= smallest[np.where(inside, at, 0)] == places[:, None]
        around = np.where(inside, np.append(others, np.uint64(0))[np.where(inside, at, -1)], np.uint64(0))
        _, first = np.unique(mix(seeds[places] + around @ (2 * np.arange(width, dtype=np.uint64) + np.uint64(3))), return_index=True)
        picked.append((seeds[places][first], places[first], around[first]))
    return picked


def with_next(seeds: np.ndarray, surroundings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each short seed together with each of the seeds that follow it, as seeds of their own, and the numbers of the short ones."""
    one, at = np.nonzero(surroundings)
    pairs, first = np.unique(mix(mix(seeds[one]) + surroundings[one, at]), return_index=True)
    return pairs, one[first]


class PrefixMaximum:
    """Fenwick tree for the best value among all places before a given one."""

    def __init__(self, size: int) -> None:
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain_matches(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Chains of matches that keep their order in both texts, best first; each match is in one chain.

    ``a`` and ``b`` are the places of common seeds of the given lengths. Seeds close to each other on one diagonal are one
    match of ``(place in a, place in b, words)``. A chain's score is its matched words less the gap costs.
    """
    order = np.lexsort((a, b - a))
    a, b, ends = a[order], b[order], (a + lengths)[order]
    diagonal = np.cumsum(np.diff(b - a, prepend=b[0] - a[0]) != 0) * (int(ends.max()) + 2 * SEED_WINDOW)
    reached = np.maximum.accumulate(diagonal + ends)
    starts = np.flatnonzero(np.concatenate([[True], (diagonal + a)[1:] > reached[:-1] + SEED_WINDOW]))
    matches = sorted(zip(a[starts].tolist(), b[starts].tolist(), (np.maximum.reduceat(ends, starts) - a[starts]).tolist()))
    places = {place: i for i, place in enumerate(sorted({end for _, y, n in matches for end in (y, y + n)}))}
    tree, scores, previous, waiting = PrefixMaximum(len(places)), [], [], []
    for i, (x, y, n) in sorted(enumerate(matches)):
        while waiting and waiting[0][0] <= x:  # matches that have ended in the first text
            _, j = heapq.heappop(waiting)
            u, v, m = matches[j]
            tree.put(places[v + m], (scores[j] + GAP_COST * (u + v + 2 * m), j))
        value, j = tree.before(places[y] + 1)
        gain = value - GAP_COST * (x + y) if j >= 0 else 0.0
        if gain > 0 and max(x - matches[j][0] - matches[j][2], y - matches[j][1] - matches[j][2]) <= MAX_GAP:
            scores.append(n + gain)
            previous.append(j)
        else:
            scores.append(float(n))
            previous.append(-1)
        heapq.heappush(waiting, (x + n, i))
    chains, used = [], set()
    for i in sorted(range(len(matches)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = previous[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def align(chain: list[tuple[int, int, int]], a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, int]:
    """Start and end of a chain's passage in both texts, and how many of its words are equal.

    Matches grow to both sides word by word as far as the texts agree.
    """
    equal, (start_a, start_b, _), end_a, end_b = 0, chain[0], 0, 0
    for i, (x, y, n) in enumerate(chain):
        back = min(x - end_a, y - end_b)
        differs = np.flatnonzero(a[x - back:x][::-1] != b[y - back:y][::-1])
        back = int(differs[0]) if len(differs) else back
        next_a, next_b = chain[i + 1][:2] if i + 1 < len(chain) else (len(a), len(b))
        ahead = min(next_a - x - n, next_b - y - n)
        differs = np.flatnonzero(a[x + n:x + n + ahead] != b[y + n:y + n + ahead])
        ahead = int(differs[0]) if len(differs) else ahead
        if i == 0:
            start_a, start_b = x - back, y - back
        equal += back + int((a[x:x + n] == b[y:y + n]).sum()) + ahead
        end_a, end_b = x + n + ahead, y + n + ahead
    return start_a, end_a, start_b, end_b, equal


def shared_passages(docs: DataFrame, min_words: int = 50, min_equal: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another one.

    Words are compared with A-Z in lower case. Returns ``doc_id``, ``other_id``, the passage as word numbers
    (``start``, ``end``, ``other_start``, ``other_end``; ends are exclusive) and ``equal_words``, for passages of which at least
    the share ``min_equal`` is equal in order. Of all documents with a run of ``min_words`` words, one stands for the others:
    each document is compared with those, so a passage in a thousand documents gives about a thousand rows,
    not a pair for every two. Null and short texts share nothing; equal rows count as one document.

    Every run of ``min_words`` equal words leads to the first document by hash that has all of it. Edited passages are
    found by short seeds, each with the first document that has it, and the first that has it before the same next seed; one can be
    missed where all those documents hold too little of it. For the most frequent seeds and runs the first document is looked up
    beforehand, so their places are paired where they are read and never meet in one task.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_seeds(docs, min_words))
    seeds = map_rows(docs.select("row", "text"), lambda rows: _paired_seeds(rows, frequent.value, min_words),
                     "seed long, row long, place int, words int, around binary, other long, other_place int")
    matches = (seeds.repartition("seed").sortWithinPartitions("seed", "row")
               .mapInArrow(_with_first, "row long, other long, place int, other_place int, words int")
               .withColumn("pair", F.xxhash64("row", "other")))
    chains = stored(matches.repartition("pair").sortWithinPartitions("pair").mapInArrow(
        lambda batches: _chains(batches, min_words), "row long, other long, chain array<int>"))
    texts = docs.dropDuplicates(["row"])
    ends = chains.select("row").union(chains.select("other")).distinct()
    texts = stored(texts.join(ends.hint("merge"), "row", "left_semi"))
    both = (chains.join(texts, "row").join(texts.select(F.col("row").alias("other"), F.col("doc_id").alias("other_id"),
                                                        F.col("text").alias("other_text")), "other"))
    return (map_rows(both.select("doc_id", "text", "other_id", "other_text", "chain"), _align_rows,
                     "doc_id long, other_id long, start int, end int, other_start int, other_end int, equal_words int", slice_rows=64)
            .where((F.greatest(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start")) * min_equal
                    <= F.col("equal_words")) & (F.least(F.col("end") - F.col("start"), F.col("other_end") - F.col("other_start")) >= min_words)).distinct())


def _frequent_seeds(docs: DataFrame, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent seeds, pairs of short seeds and runs of ``min_words`` words in order, the first row that has each, and its place there.

    They only settle where places are paired: what is not among them is paired by seed, with the same documents.
    """
    def seeds(rows: pa.RecordBatch) -> dict:
        out: dict[str, list] = {"seed": [np.zeros(0, np.uint64)], "row": [np.zeros(0, np.int64)], "place": [np.zeros(0, np.int64)]}
        for row, text in zip(rows["row"].to_pylist(), rows["text"].to_pylist()):
            words = hash_words(lower_words(text))
            runs, at = np.unique(ngram_hashes(words, min_words), return_index=True)
            picked = picked_seeds(words, min_words)
            pairs, which = with_next(picked[0][0], picked[0][2])
            for found, places in [(runs, at), (pairs, picked[0][1][which]), *(each[:2] for each in picked)]:
                found, first = np.unique(found, return_index=True)
                for name, values in zip(out, (found, np.full(len(found), row), places[first])):
                    out[name].append(values)
        return {"seed": signed(np.concatenate(out["seed"])), "row": np.concatenate(out["row"]), "place": np.concatenate(out["place"]).astype(np.int32)}

    first = docs.where(F.col("row") < -(1 << 63) + (1 << 64) // FIRST_SHARE).select("row", "text")
    found = (map_rows(first, seeds, "seed long, row long, place int").groupBy("seed")
             .agg(F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("first")).where(F.col("n") >= FREQUENT_FROM)
             .orderBy(F.desc("n"), "seed").limit(FREQUENT_SEEDS).select("seed", "first.row", "first.place").toPandas().sort_values("seed"))
    if found.empty:
        return np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int32)
    return found["seed"].to_numpy(np.int64), found["row"].to_numpy(np.int64), found["place"].to_numpy(np.int32)


def _paired_seeds(rows: pa.RecordBatch, frequent: tuple[np.ndarray, np.ndarray, np.ndarray], min_words: int) -> dict:
    """Seeds of each row; frequent ones already have their first row, and are spread by row instead of seed.

    The runs around a frequent long seed become seeds of their own, and so does a frequent short one with each of the next.
    """
    known, first, first_place = frequent
    parts, around = [], []

    def add(seed: np.ndarray, row: int, place: np.ndarray, words: int, surroundings: np.ndarray | None) -> np.ndarray:
        at = np.searchsorted(known[:-1], signed(seed))
        found = known[at] == signed(seed)
        keep = np.ones(len(seed), bool)
        if surroundings is None:  # of frequent runs that follow each other in both texts, one in a window will do
            _, some = np.unique(mix(mix(first[at].view(np.uint64)) + ((first_place[at] - place << 32) + place // SEED_WINDOW).view(np.uint64)), return_index=True)
            keep = ~found
            keep[some] = True
        parts.append([column[keep] for column in (np.where(found, row, signed(seed)), np.full(len(seed), row), place,
                                                  np.full(len(seed), words), ~found, first[at], first_place[at])])
        if surroundings is None:
            around.extend([b""] * int(keep.sum()))
        else:
            short = np.where(surroundings > 0, surroundings >> np.uint64(32) | np.uint64(1), np.uint64(0)).astype(np.uint32)
            around.extend(b"" if paired else each.tobytes() for paired, each in zip(found.tolist(), short))
        return found

    for row, text in zip(rows["row"].to_pylist(), rows["text"].to_pylist()):
        words = hash_words(lower_words(text))
        for length, (seeds, places, surroundings) in zip(SEED_WORDS, picked_seeds(words, min_words)):
            found = add(seeds, row, places, length, surroundings)
            if length == SEED_WORDS[0] and found.any():
                pairs, which = with_next(seeds[found], surroundings[found])
                add(pairs, row, places[found][which], length, np.zeros((len(pairs), FOLLOWING), np.uint64))
            elif found.any():
                width = surroundings.shape[1]
                starts = places[found][:, None] - width + 1 + np.arange(width)
                runs, at = np.unique(surroundings[found], return_index=True)
                add(runs[runs > 0], row, starts.ravel()[at][runs > 0], min_words, None)
    seed, row, place, length, alone, other, other_place = (np.concatenate(column) for column in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 7
    alone = alone.astype(bool)
    return {"seed": seed, "row": row, "place": place.astype(np.int32), "words": length.astype(np.int32), "around": around,
            "other": pa.array(other, mask=alone), "other_place": pa.array(other_place.astype(np.int32), mask=alone)}


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs every place of a seed with the seed's first row, and with the first that has the same surroundings.

    Rows come in order of seeds. Those of the last seed that stand for others are kept for the next batch.
    """
    held = None
    for batch in batches:
        paired = batch["other"].is_valid().to_numpy(zero_copy_only=False)
        yield _matches(*(batch.filter(pa.array(paired))[name].to_numpy() for name in ("row", "other", "place", "other_place", "words")))
        rest = pa.Table.from_batches([batch.filter(pa.array(~paired))])
        old = held.num_rows if held else 0
        rest = pa.concat_tables([held, rest]) if held else rest
        if rest.num_rows == old:
            continue
        seed, row, place, words = (rest[name].to_numpy() for name in ("seed", "row", "place", "words"))
        starts = np.flatnonzero(np.concatenate([[True], seed[1:] != seed[:-1]]))
        sizes = np.diff(np.append(starts, len(seed)))
        first = np.repeat(starts, sizes)
        stands = first == np.arange(len(seed))
        pairs = [np.stack([np.arange(old, len(seed)), first[old:]])]
        for length in SEED_WORDS:
            some = np.flatnonzero((np.repeat(sizes, sizes) > 1) & (words == length))
            if not len(some):
                continue
            around = np.frombuffer(b"".join(rest["around"].take(pa.array(some)).to_pylist()), np.uint32).reshape(len(some), -1)
            one, at = np.nonzero(around)
            salt = at.astype(np.uint64) * np.uint64(length == SEED_WORDS[1]) << np.uint64(32)
            keys = mix(mix(seed[some[one]].view(np.uint64)) + (around[one, at] + salt))
            _, begins, which = np.unique(keys, return_index=True, return_inverse=True)
            here, there = some[one], some[one[begins[which]]]
            stands[there] = True
            more = (here >= old) & (there != first[here])
            pairs.append(np.stack(np.divmod(np.unique(here[more] * len(seed) + there[more]), len(seed))))
        here, there = np.concatenate(pairs, axis=1)
        yield _matches(row[here], row[there], place[here], place[there], words[here])
        held = rest.filter(pa.array(stands & (first == first[-1]))).combine_chunks()


def _matches(row: np.ndarray, other: np.ndarray, place: np.ndarray, other_place: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
    """Matches between different rows."""
    columns = [column[row != other] for column in (row, other, place, other_place, words)]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
        names=["row", "other", "place", "other_place", "words"])


def _chains(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for _, rows in sorted_groups(batches, "pair"):
        a, b, lengths = (rows[name].to_numpy().astype(np.int64) for name in ("place", "other_place", "words"))
        # A passage can reach one window beyond its outermost seeds.
        reach = 2 * SEED_WINDOW
        if (a + lengths).max() - a.min() + reach < min_words or (b + lengths).max() - b.min() + reach < min_words:
            continue
        chains = [[int(v) for match in chain for v in match] for chain in chain_matches(a, b, lengths)
                  if chain[-1][0] + chain[-1][2] - chain[0][0] + reach >= min_words]
        if chains:
            yield pa.RecordBatch.from_arrays(
                [pa.array([rows["row"][0].as_py()] * len(chains)), pa.array([rows["other"][0].as_py()] * len(chains)),
                 pa.array(chains, pa.list_(pa.int32()))], names=["row", "other", "chain"])


def _align_rows(rows: pa.RecordBatch) -> dict:
    out: dict[str, list] = {name: [] for name in (
        "doc_id", "other_id", "start", "end", "other_start", "other_end", "equal_words")}
    for doc_id, text, other_id, other_text, chain in zip(*(column.to_pylist() for column in rows.columns)):
        chain = list(zip(chain[::3], chain[1::3], chain[2::3]))
        passage = align(chain, hash_words(lower_words(text)), hash_words(lower_words(other_text)))
        for name, value in zip(out, (doc_id, other_id, *passage)):
            out[name].append(value)
    return out
