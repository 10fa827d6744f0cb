"""Language identification with hyperdimensional letter vectors."""
from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.text import keep_names, map_rows

#: Length of the vectors.
DIMENSIONS = 512
#: A blank, 26 Latin letters and 13 bins that all other letters are dealt to by code point.
SYMBOLS = 40
_OTHER_BINS = SYMBOLS - 27
_TRIGRAMS = SYMBOLS ** 3
#: Documents whose vectors are summed in one matrix product.
_TOGETHER = 256


def letter_trigrams(text: str) -> np.ndarray:
    """Ids of the letter trigrams of ``text`` in order; runs of other characters count as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = np.where((codes >= 97) & (codes <= 122), codes - 96, 0).astype(np.int64)
    foreign = np.flatnonzero(codes > 127)
    if len(foreign):
        values, where = np.unique(codes[foreign], return_inverse=True)
        bins = [27 + int(v) % _OTHER_BINS if chr(v).isalpha() else 0 for v in values]
        symbols[foreign] = np.array(bins)[where]
    if not symbols.any():
        return symbols[:0]
    symbols = np.concatenate([[0], symbols, [0]])
    symbols = symbols[(symbols != 0) | np.concatenate([[True], symbols[:-1] != 0])]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


class TrigramSpace:
    """Vectors of +1 and -1 per symbol; a trigram binds its letters' vectors, shifted by position."""

    def __init__(self, seed: int = 11) -> None:
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.first, self.second, self.third = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters

    def bundle(self, texts: list[np.ndarray]) -> np.ndarray:
        """For each list of trigrams the sum of their vectors, scaled to length 1 (0 for an empty list)."""
        used = np.zeros(_TRIGRAMS, bool)
        for trigrams in texts:
            used[trigrams] = True
        ids, place = np.flatnonzero(used), np.cumsum(used) - 1
        counts = np.zeros((len(texts), len(ids)), np.float32)
        for row, trigrams in zip(counts, texts):
            row += np.bincount(place[trigrams], minlength=len(ids))
        return self.combine(counts, ids)

    def combine(self, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Unit vectors of texts given by the ``counts`` of the trigrams ``ids``, a row for each text."""
        total = np.zeros((len(counts), DIMENSIONS), np.float32)
        for start in range(0, len(ids), 4096):
            some = ids[start:start + 4096]
            bound = (self.first[some // (SYMBOLS * SYMBOLS)] * self.second[some // SYMBOLS % SYMBOLS]
                     * self.third[some % SYMBOLS])
            total += counts[:, start:start + 4096] @ bound.astype(np.float32)
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One unit vector per value of ``lang``, bundled from all its documents' trigrams.

    Rows with a null ``lang`` or without letters teach nothing. The trigrams are counted on the
    executors; per language at most 64,000 counts come to the driver.
    """
    counts = (map_rows(docs.where("lang is not null and text is not null").select("lang", "text"),
                       _count_trigrams, "lang string, trigram int, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())
    space = TrigramSpace()
    prototypes = {}
    for lang, rows in sorted(counts.groupby("lang")):
        prototypes[lang] = space.combine(rows["n"].to_numpy(np.float32)[None], rows["trigram"].to_numpy())[0]
    return prototypes


def _count_trigrams(rows: pa.RecordBatch) -> dict:
    texts: dict[str, list[str]] = {}
    for lang, text in zip(rows["lang"].to_pylist(), rows["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    out: dict[str, list] = {"lang": [], "trigram": [], "n": []}
    for lang, parts in texts.items():
        counts = np.zeros(_TRIGRAMS, np.int64)
        for text in parts:
            counts += np.bincount(letter_trigrams(text), minlength=_TRIGRAMS) if len(text) > 20_000 else 0
        short = [letter_trigrams(text) for text in parts if len(text) <= 20_000]
        if short:
            counts += np.bincount(np.concatenate(short), minlength=_TRIGRAMS)
        found = np.flatnonzero(counts)
        out["lang"] += [lang] * len(found)
        out["trigram"] += found.tolist()
        out["n"] += counts[found].tolist()
    return out


@keep_names
def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to each document, from its whole text alone.

    ``score`` is the cosine between the document's vector and the nearest prototype, at least 0.
    A text that is null or has no letter gets ``und`` and 0, as does every text when nothing was
    learned. Ties go to the first language by name.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[name] for name in names], np.float32).reshape(len(names), DIMENSIONS)
    space = TrigramSpace()

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for start in range(0, len(texts), _TOGETHER):
            trigrams = [letter_trigrams(text or "") for text in texts[start:start + _TOGETHER]]
            if names:
                cosines = space.bundle(trigrams) @ matrix.T
                found += [(names[row.argmax()], float(np.clip(row.max(), 0, 1))) if len(ids) else ("und", 0.0)
                          for ids, row in zip(trigrams, cosines)]
            else:
                found += [("und", 0.0)] * len(trigrams)
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("_found", nearest("text"))
            .withColumn("lang_pred", F.col("_found.lang_pred")).withColumn("score", F.col("_found.score")).drop("_found"))
