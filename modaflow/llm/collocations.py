"""Phrases whose words go together, from exact counts of all short phrases of a corpus.

Every word starts a suffix of its piece of text, cut to the longest phrase length. Suffixes are routed
by their leading words: a route is a range of the order of suffixes, so all occurrences of a phrase meet in
one task, but for the few phrases that a border cuts. There a sort, one word deeper each time,
brings equal phrases together; their number is the count. Rare ones are given up at once.
"""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, mix, numbered_words, run_starts, signed

MAX_WORDS = 4
_ROUTE_BYTES = 9_000_000  # of text, about a million and a half suffixes
_SAMPLE_BYTES = 32_000_000
_FLUSH_BYTES = 4_000_000
_BREAK = b"."  # never part of a word
_PIECES = bytes.maketrans(b".,;:!?\n\v\f\r", _BREAK * 10)
# How many high bits of each word's hash the order of suffixes looks at, most for the first word.
_ORDER_BITS = (21, 14, 14, 14)

_ROUTED = "route int, langs array<string>, shares array<int>, words array<string>, hashes binary, suffixes binary, times binary"
_COUNTED = "ids array<long>, lang string, word string, n long"


def _split(text: str | None) -> bytes:
    """Text with A-Z lower-cased, and a full stop as a word of its own after each piece."""
    pieces = (text or "").encode("utf-8", "replace").lower().translate(_PIECES)
    return pieces.replace(_BREAK, b" . ") + b" . "


def _order_key(hashes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Place of each suffix in the order that the routes cut. ``columns`` holds the numbers of its words in ``hashes``."""
    key = np.zeros(columns.shape[1], np.uint64)
    for column, bits in zip(columns, _ORDER_BITS):
        key <<= np.uint64(bits)
        key |= (hashes >> np.uint64(64 - bits))[column]
    return key.view(np.int64)


class _Suffixes:
    """Texts read so far, by language, to be turned into suffixes."""

    def __init__(self) -> None:
        self.texts: dict[str, list[bytes]] = {}
        self.size = 0

    def add(self, text: str | None, lang: str | None) -> None:
        split = _split(text)
        self.texts.setdefault("und" if lang is None else lang, []).append(split)
        self.size += len(split)

    def table(self) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        """Hashes and texts of all different words, the suffixes as numbers of their words, with 0 past the end of a
        piece, and the first number of each language. The hash of a word depends on the language, so phrases of
        different languages never meet."""
        hashes, spelled, numbers, firsts, made = [np.zeros(1, np.uint64)], [pa.array([""], pa.large_string())], [], [], 1
        for lang, texts in self.texts.items():
            words, places = numbered_words(b"".join(texts))
            salt = np.uint64(xxhash.xxh3_64_intdigest(lang, 1))  # unlike the hash of any word
            own = np.arange(made, made + len(words))
            own[pc.index(words, _BREAK.decode()).as_py()] = 0
            hashes.append(mix(hash_words(words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)) ^ salt) | np.uint64(1))
            spelled.append(words)
            numbers.append(own.astype(np.int32)[places])
            firsts.append(made)
            made += len(own)
        padded = np.concatenate([*numbers, np.zeros(MAX_WORDS, np.int32)])
        places = np.flatnonzero(padded)
        columns = np.empty((MAX_WORDS, len(places)), np.int32)
        columns[0] = padded[places]
        for k in range(1, MAX_WORDS):
            columns[k] = padded[places + k] * (columns[k - 1] > 0)
        return np.concatenate(hashes), columns, pa.concat_arrays(spelled), np.array(firsts)


def _route_borders(docs: DataFrame) -> np.ndarray:
    """Order keys that cut all suffixes into routes of like size, from a sample of at most ``_SAMPLE_BYTES`` or so.
    They only decide which task counts a phrase, never a count."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    routes = total // _ROUTE_BYTES
    if not routes:
        return np.empty(0, np.int64)
    share = min(1_000_000, _SAMPLE_BYTES * 1_000_000 // total)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _Suffixes()
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                found.add(text.as_py(), lang.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(_order_key(*found.table()[:2]))], ["key"])

    sample = docs.where(F.pmod(F.xxhash64("text", "lang", F.rand(7)), F.lit(1_000_000)) < share).mapInArrow(keys, "key long")
    cuts = [(i + 1) / (routes + 1) for i in range(routes)]
    found = sample.agg(F.percentile_approx("key", cuts, 20 * (routes + 1))).first()[0]
    return np.unique(np.array(found or [], np.int64))


def _routed(docs: DataFrame, borders: np.ndarray) -> DataFrame:
    """Suffixes packed by route, equal ones of a task together with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Suffixes()
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                held.add(text.as_py(), lang.as_py())
                if held.size >= _FLUSH_BYTES:
                    yield _packed(held, borders)
                    held = _Suffixes()
        if held.size:
            yield _packed(held, borders)

    return docs.mapInArrow(run, _ROUTED)


def _number_type(words: int) -> type:
    """Smallest type that numbers so many words."""
    return np.uint16 if words <= 1 << 16 else np.uint32


def _packed(held: _Suffixes, borders: np.ndarray) -> pa.RecordBatch:
    hashes, columns, spelled, firsts = held.table()
    keys = _order_key(hashes, columns)
    order = np.argsort(keys)
    keys, columns = keys[order], columns[:, order]
    first = run_starts(*columns)
    times = np.diff(first, append=columns.shape[1]).astype(np.uint32)
    keys, columns = keys[first], columns[:, first]
    cuts = [0, *np.searchsorted(keys, borders, side="left").tolist(), len(keys)]
    langs = list(held.texts)
    out: list[list] = [[] for _ in range(6)]
    leads = [np.zeros(0, np.int64)]
    used = np.zeros(len(hashes), bool)
    number = np.zeros(len(hashes), np.uint32)
    for route, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start == end:
            continue
        part = columns[:, start:end]
        # Words that lead suffixes come first, by language. Only their texts are sent.
        used[part[0]] = True
        lead = np.flatnonzero(used)
        used[part] = True
        used[lead] = False
        own = np.concatenate([lead, np.flatnonzero(used)])
        used[own] = False
        number[own] = np.arange(len(own), dtype=np.uint32)
        leads.append(lead)
        shares = np.diff(np.searchsorted(lead, firsts), append=len(lead))
        for column, value in zip(out, (route, [langs[i] for i in np.flatnonzero(shares)], shares[shares > 0], hashes[own].tobytes(),
                                       number[part].astype(_number_type(len(own))).tobytes(), times[start:end].tobytes())):
            column.append(value)
    ends = np.cumsum([len(lead) for lead in leads]).astype(np.int32)
    words = pa.ListArray.from_arrays(ends, spelled.take(pa.array(np.concatenate(leads))).cast(pa.string()))
    routes, langs, shares, *packed = (pa.array(column, kind) for column, kind in zip(
        out, (pa.int32(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.binary(), pa.binary(), pa.binary())))
    return pa.RecordBatch.from_arrays([routes, langs, shares, words, *packed], ["route", "langs", "shares", "words", "hashes", "suffixes", "times"])


def _counted(routed: DataFrame, borders: np.ndarray, min_count: int) -> DataFrame:
    """Count of each phrase with at least ``min_count`` occurrences, and, as the empty phrase, of all words by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        route, parts, leads, words, langs = 0, [], [], [], []
        for batch in batches:
            words.append(batch.column("words").flatten())
            for row in batch.drop_columns("words").to_pylist():
                route = row["route"]
                hashes = np.frombuffer(row["hashes"], np.uint64)
                parts.append((hashes, np.frombuffer(row["suffixes"], _number_type(len(hashes))).reshape(MAX_WORDS, -1), np.frombuffer(row["times"], np.uint32)))
                leads.append(hashes[:sum(row["shares"])])
                langs += zip(row["langs"], row["shares"])
        if parts:
            yield _route_counts(parts, np.concatenate(leads), pa.chunked_array(words), langs, borders[max(0, route - 1):route + 1], min_count)

    found = routed.repartitionById(len(borders) + 1, "route").mapInArrow(run, _COUNTED)
    found = found.groupBy("ids", "lang").agg(F.max("word").alias("word"), F.sum("n").alias("n"))
    return found.where((F.col("n") >= min_count) | (F.size("ids") == 0))


def _route_counts(parts: list[tuple], leads: np.ndarray, words: pa.ChunkedArray, langs: list[tuple[str, int]], borders: np.ndarray,
                  min_count: int) -> pa.RecordBatch:
    """Counts in one route. ``leads`` are the hashes of ``words``, and ``langs`` says how many of these in a row have which language."""
    hashes = np.sort(np.concatenate([np.zeros(1, np.uint64), *(part[0] for part in parts)]))
    hashes = hashes[run_starts(hashes)]
    columns = np.concatenate([np.searchsorted(hashes, own).astype(np.int32)[suffixes] for own, suffixes, _ in parts], axis=1)
    times = np.concatenate([part[2] for part in parts]).astype(np.int64)
    parts.clear()
    # How many leading words of a suffix its route shares with a neighbour: counts of such phrases are added up later.
    shared = np.zeros(columns.shape[1], np.int8)
    keys = _order_key(hashes, columns)
    for length in range(1, MAX_WORDS):
        low = np.int64(sum(_ORDER_BITS[length:]))
        shared[np.isin(keys >> low, borders >> low)] = length
    del keys

    names = list(dict(langs))
    codes = {lang: code for code, lang in enumerate(names)}
    spelled, spoken = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), np.int64)
    at = np.searchsorted(hashes, leads)
    spelled[at] = np.arange(len(leads))
    spoken[at] = np.repeat([codes[lang] for lang, _ in langs], [share for _, share in langs])

    names = pa.array(names, pa.string())
    totals = np.bincount(spoken, np.bincount(columns[0], times, len(hashes)), len(names)).astype(np.int64)
    out = [_counts(np.zeros((0, len(names)), np.int64), totals, names)]
    for length, (rows, counts) in enumerate(frequent_prefixes(columns, times, shared, min_count), 1):
        found = columns[:length, rows]
        texts = (names.take(pa.array(spoken[found[0]])), words.take(pa.array(spelled[found[0]])).combine_chunks()) if length == 1 else ()
        out.append(_counts(signed(hashes[found]), counts, *texts))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0]


def _counts(ids: np.ndarray, counts: np.ndarray, langs: pa.Array | None = None, words: pa.Array | None = None) -> pa.RecordBatch:
    """Rows of counted phrases. ``ids`` has a row for each word of them."""
    ends = np.arange(len(counts) + 1, dtype=np.int32) * len(ids)
    none = pa.nulls(len(counts), pa.string())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(ids.T.ravel())), none if langs is None else langs,
                                       none if words is None else words, pa.array(counts)], ["ids", "lang", "word", "n"])


def frequent_prefixes(columns: np.ndarray, times: np.ndarray, shared: np.ndarray, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorts suffixes one word deeper each time; yields, for each length, a suffix and the count of every phrase that starts one.

    ``columns`` has a row for each word of the suffixes, 0 past the end, and ``times`` how often each suffix occurs. Those
    of phrases with fewer than ``min_count`` occurrences are not sorted any further, unless ``shared`` says that
    phrases of this length are also counted elsewhere.
    """
    pointers, phrases = np.arange(columns.shape[1], dtype=np.int32), np.zeros(columns.shape[1], np.int64)
    for length, column in enumerate(columns, 1):
        keys = phrases << 32 | column[pointers]
        inside = np.flatnonzero(keys & 0xFFFFFFFF)
        keys = keys[inside]
        order = np.argsort(keys)
        pointers, keys = pointers[inside[order]], keys[order]
        starts = run_starts(keys)
        if not len(starts):
            return
        counts = np.add.reduceat(times[pointers], starts)
        frequent = (counts >= min_count) | (np.maximum.reduceat(shared[pointers], starts) >= length)
        yield pointers[starts[frequent]], counts[frequent]
        sizes = np.diff(starts, append=len(pointers))
        pointers = pointers[np.repeat(frequent, sizes)]
        phrases = np.repeat(np.arange(np.count_nonzero(frequent)), sizes[frequent])


def _exact(column: str):
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, absorbed_percent: int = 80) -> DataFrame:
    """The phrases of two to four words in each language whose parts occur together most often.

    Texts (``text``) are lower-cased (A-Z), split into pieces at ``. , ; : ! ?`` and line ends, and the pieces into words at spaces
    and tabs. Languages (``lang``, null as ``und``) are counted apart. A phrase with ``a >= min_count`` occurrences can be cut after
    each word but the last. With ``l`` and ``r`` occurrences of the two sides, a cut scores ``floor(2000000 * a / (l + r))``, and
    the lowest score counts, of equal ones the first. Phrases inside a longer one with at least ``absorbed_percent`` of their
    occurrences are left out.

    Returns the ``top`` phrases of each language as ``lang, rank, phrase, a, l, r, n, score``, by score, occurrences and
    phrase; ``n`` is the number of all words in the language. A null or empty text has no words, equal rows count each,
    and an empty table gives an empty result. Other columns are ignored. Words are compared by 64-bit hash.
    """
    docs = docs.select("text", "lang")
    borders = _route_borders(docs)
    counts = stored(_counted(_routed(docs, borders), borders, min_count))
    phrases = counts.where(F.size("ids") > 0).select("ids", "n")
    long = phrases.where(F.size("ids") > 1)

    inner = long.select("n", F.explode(F.expr("""flatten(transform(sequence(2, size(ids)), length ->
        transform(sequence(1, size(ids) - length + 1), start -> slice(ids, start, length))))""")).alias("part"), "ids")
    inner = inner.where(F.size("part") < F.size("ids")).groupBy("part").agg(F.max("n").alias("within"))
    kept = long.join(inner, F.col("ids") == F.col("part"), "left").where(
        F.col("within").isNull() | (100 * _exact("within") < absorbed_percent * _exact("n"))).select("ids", F.col("n").alias("a"))

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("ids", F.lit(1), F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, F.size("ids")))
    cuts = cuts.join(phrases.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(phrases.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    cuts = cuts.withColumn("score", F.expr("(2000000 * cast(a AS decimal(20,0))) div (cast(l AS decimal(20,0)) + r)"))
    scored = cuts.groupBy("ids").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("ids", "cut.*")

    words = counts.where(F.size("ids") == 1).select(F.get("ids", F.lit(0)).alias("id"), "word", "lang")
    spelled = scored.select("ids", F.posexplode("ids").alias("at", "id")).join(words, "id").groupBy("ids").agg(
        F.max("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = counts.where(F.size("ids") == 0).select("lang", "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.join(spelled, "ids").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
