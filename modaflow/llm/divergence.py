"""Quality rules that compare a document's histograms with those of its language."""
from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, keep_names, map_rows, ngram_hashes, row_function

#: Lower case, upper case, digits, blanks, sentence marks, other marks, and characters beyond ASCII.
CLASSES = 7
#: Stands for the number of documents among the counts of classes.
_DOCUMENTS = -1
_CLASS_OF_BYTE = np.full(256, 5, np.uint8)
_CLASS_OF_BYTE[97:123], _CLASS_OF_BYTE[65:91], _CLASS_OF_BYTE[48:58], _CLASS_OF_BYTE[128:] = 0, 1, 2, 6
_CLASS_OF_BYTE[[32, 9, 10, 11, 12, 13]] = 3
_CLASS_OF_BYTE[[ord(mark) for mark in ".,;:?'\"()-"]] = 4
_SYMBOLS = np.isin(np.arange(256), [ord(mark) for mark in "#*$%&|<>"])


def character_classes(text: bytes) -> np.ndarray:
    """How many characters of each class the text holds."""
    data = np.frombuffer(text, np.uint8)
    return np.bincount(_CLASS_OF_BYTE[data[(data & 0xC0) != 0x80]], minlength=CLASSES)


def jensen_shannon(histogram: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance to each row of ``others``, from 0 (equal) to 1 (nothing in common).

    The rows of ``others`` add up to 1.
    """
    p = histogram / max(histogram.sum(), 1e-12)
    middle = (others + p) / 2 + 1e-300
    tiny = 1e-300
    total = (p * np.log2((p + tiny) / middle)).sum(axis=1) + (others * np.log2((others + tiny) / middle)).sum(axis=1)
    return np.sqrt(np.clip(total / 2, 0, 1))


@dataclass
class References:
    """Character classes and common words of each language; every row adds up to 1.

    The last column of ``words`` stands for all words that are not in ``vocabulary``.
    """

    classes: np.ndarray
    vocabulary: list[bytes]
    words: np.ndarray

    def distance(self, data: bytes) -> float:
        """Mean distance of a text's two histograms from the nearest language."""
        found = Counter(data.lower().split())
        counts = np.array([*(found.get(word, 0) for word in self.vocabulary), 0], float)
        counts[-1] = found.total() - counts.sum()
        classes = jensen_shannon(character_classes(data).astype(float), self.classes)
        return float(((classes + jensen_shannon(counts, self.words)) / 2).min())


def language_references(docs: DataFrame, common_words: int = 100, min_docs: int = 10, min_words: int = 50,
                        max_repeat_percent: int = 50) -> References | None:
    """Histograms of each value of ``lang`` over all its sound documents; None if there is none.

    A document is sound if it has ``min_words`` words and at most ``max_repeat_percent`` of them repeat, as in :func:`judge_documents`.
    A language with under ``min_docs`` of them is no reference: else a few odd documents with a label of their own would vouch
    for themselves. The vocabulary joins the ``common_words`` most frequent words of every language. Rows with a
    null text or language are left out.
    """
    def count(rows: pa.RecordBatch) -> dict:
        words: dict[str, Counter] = {}
        classes: dict[str, np.ndarray] = {}
        sound: Counter = Counter()
        for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
            data = text.encode("utf-8", "replace")
            spoken = data.split()
            if _fails(len(spoken), _repeated_words(spoken), min_words, max_repeat_percent):
                continue
            sound[lang] += 1
            words.setdefault(lang, Counter()).update(data.lower().split())
            classes[lang] = classes.get(lang, 0) + character_classes(data)
        out: dict[str, list] = {"lang": [], "class": [], "word": [], "n": []}
        for lang, found in words.items():
            out["lang"] += [lang] * (1 + CLASSES + len(found))
            out["class"] += [_DOCUMENTS, *range(CLASSES), *[None] * len(found)]
            out["word"] += [None, *[None] * CLASSES, *found]
            out["n"] += [sound[lang], *classes[lang].tolist(), *found.values()]
        return out

    counts = stored(map_rows(docs.where("lang is not null and text is not null").select("lang", "text"), count,
                             "lang string, class int, word binary, n long", slice_rows=10_000)
                    .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))
    known_langs = counts.where((F.col("class") == _DOCUMENTS) & (F.col("n") >= min_docs)).select("lang")
    counts = counts.where(F.coalesce(F.col("class") != _DOCUMENTS, F.lit(True))).join(known_langs, "lang", "left_semi")
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    words = counts.where("class is null")
    common = words.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= common_words)
    vocabulary = [bytes(row.word) for row in common.select("word").distinct().orderBy("word").collect()]
    classes = counts.where("class is not null").toPandas().pivot_table("n", "lang", "class", "sum", 0.0)
    if not len(classes):
        return None
    totals = words.groupBy("lang").agg(F.sum("n").alias("n")).toPandas().set_index("lang")["n"]
    known = words.join(common.select("word").distinct(), "word").toPandas()
    matrix = np.zeros((len(classes), len(vocabulary) + 1))
    rows, columns = {lang: i for i, lang in enumerate(classes.index)}, {word: i for i, word in enumerate(vocabulary)}
    for lang, word, n in known[["lang", "word", "n"]].itertuples(index=False):
        matrix[rows[lang], columns[bytes(word)]] = n
    matrix[:, -1] = totals.reindex(classes.index, fill_value=0).to_numpy() - matrix.sum(axis=1)
    share = lambda counts: counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-12)
    return References(share(classes.reindex(columns=range(CLASSES), fill_value=0).to_numpy(float)), vocabulary, share(matrix))


@keep_names
def judge_documents(docs: DataFrame, references: References | None, min_words: int = 50, max_repeat_percent: int = 50,
                    max_distance: float = 0.22, sampling_noise: float = 0.75) -> DataFrame:
    """Adds counts, ``base_failed``, ``distance`` and ``kept`` to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in 3-word windows found twice or more). A document
    fails if it has under ``min_words`` words or more than ``max_repeat_percent`` of them repeat.
    ``distance`` is the mean Jensen-Shannon distance of its character classes and common words from the
    nearest language. It is kept up to ``max_distance`` plus ``sampling_noise`` over the root of
    ``n_words``, as a short text strays further by chance. Without any reference the distance is null and
    does not count. A null text has no words. Existing columns of these names are replaced.
    """
    def judge(text: str | None) -> tuple:
        data = (text or "").encode("utf-8", "replace")
        words = data.split()
        n_words, n_repeat = len(words), _repeated_words(words)
        lines = [line for line in data.split(b"\n") if line.strip()]
        failed = _fails(n_words, n_repeat, min_words, max_repeat_percent)
        distance = references.distance(data) if references and words else None
        limit = max_distance + sampling_noise / max(n_words, 1) ** 0.5
        return (n_words, len(b"".join(words).decode("utf-8")), int(_SYMBOLS[np.frombuffer(data, np.uint8)].sum()),
                len(lines) - len(set(lines)), n_repeat, failed, distance,
                not failed and (distance is None or distance <= limit))

    returns = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, distance double, kept boolean")
    names = [column.split()[0] for column in returns.split(", ")]
    rows = docs.drop(*names).withColumn("_judged", row_function(judge, returns)("text"))
    return rows.select("*", "_judged.*").drop("_judged")


def _fails(n_words: int, n_repeat: int, min_words: int, max_repeat_percent: int) -> bool:
    return n_words < min_words or 100 * n_repeat > max_repeat_percent * n_words


def _repeated_words(words: list[bytes]) -> int:
    windows = ngram_hashes(hash_words(words), 3)
    if not len(windows):
        return 0
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    repeated = np.zeros(len(words), bool)
    for shift in range(3):
        repeated[shift:shift + len(starts)] |= starts
    return int(repeated.sum())

