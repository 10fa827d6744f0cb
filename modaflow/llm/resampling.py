"""Quality selection by importance resampling with hashed n-gram models."""
from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, map_rows, mix, row_function

#: Hash buckets of the n-gram models, 8 MB for each model.
BUCKETS = 1 << 20
_TOKENS = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")


def ngram_buckets(text: str | None) -> np.ndarray:
    """Distinct buckets of a text's words, marks, and words said three times in a row.

    A run of one word also yields a bucket for each doubling of the number of such triples, so
    a text that only repeats itself stands out from one stammered word.
    """
    hashes = hash_words(_TOKENS.findall((text or "").encode("utf-8", "replace").lower()))
    repeats = int(((hashes[2:] == hashes[1:-1]) & (hashes[1:-1] == hashes[:-2])).sum()) if len(hashes) > 2 else 0
    levels = mix(np.arange(1, repeats.bit_length() + 1, dtype=np.uint64))
    return np.unique(np.concatenate([mix(hashes), levels]) >> np.uint64(44)).astype(np.int64)


def importance_weights(docs: DataFrame, min_deviation: float = 4.0) -> np.ndarray:
    """Log of target over raw probability for each bucket.

    ``docs`` has a ``text`` and a boolean ``wanted``; the wanted rows are the target, all rows are the raw
    text. The ratio is truncated at 1, so a long text cannot make up for what the target never says. It
    counts only where the target holds at least ``min_deviation`` standard deviations and a factor
    of 4 less than the raw text would predict; elsewhere it is 1.
    """
    def count(rows: pa.RecordBatch) -> dict:
        found = [ngram_buckets(text) for text in rows["text"].to_pylist()]
        flags = np.repeat(rows["wanted"].to_numpy(zero_copy_only=False).astype(np.int64), [len(f) for f in found])
        buckets, which = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
        return {"bucket": buckets, "n": np.bincount(which, minlength=len(buckets)),
                "wanted": np.bincount(which, flags, len(buckets)).astype(np.int64)}

    counts = stored(map_rows(docs.select("text", "wanted"), count, "bucket long, n long, wanted long", slice_rows=10_000)
                    .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted")))
    total, target = counts.agg(F.sum("n"), F.sum("wanted")).first()
    expected = F.col("n") * ((target or 0) / max(total or 0, 1))
    ratio = F.log((F.col("wanted") + 0.5) / (expected + 0.5))
    rare = counts.where((expected - F.col("wanted") >= min_deviation * F.sqrt(expected)) & (ratio < -math.log(4)))
    weights = np.zeros(BUCKETS, np.float32)
    for row in rare.select("bucket", ratio.alias("ratio")).collect():
        weights[row.bucket] = row.ratio
    return weights


def resample(docs: DataFrame, weights: np.ndarray, min_log_weight: float = -4.0, temperature: float = 0.25,
             seed: int = 5) -> DataFrame:
    """Draws documents without replacement in favour of those that look like the target.

    Returns one row per row of ``docs`` with ``doc_id``, ``text_hash`` (Spark's ``xxhash64`` of the text),
    ``log_weight``, the sum of the document's truncated log ratios, and ``kept``. The draw is a Gumbel
    top-k: each log weight gets Gumbel noise times ``temperature``, and the k largest are kept, where k is
    the number of documents with at least ``min_log_weight``. A text without words has a null weight and is
    never drawn. The noise depends on ``doc_id``, the text and ``seed``, so reruns agree and equal rows share
    their fate: at the cut, all of a tie are kept.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(weights)

    def weigh(text: str | None) -> tuple[float | None]:
        buckets = ngram_buckets(text)
        return (float(broadcast.value[buckets].sum()) if len(buckets) else None,)

    uniform = (F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    drawn = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               row_function(weigh, "w double")("text")["w"].alias("log_weight"))
                   .withColumn("_key", F.col("log_weight") - F.log(-F.log(uniform)) * temperature))
    cut = _kth_largest(drawn.select("_key"), drawn.where(F.col("log_weight") >= min_log_weight).count())
    return drawn.withColumn("kept", F.coalesce(F.col("_key") >= cut, F.lit(False))).drop("_key")


def _kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value, found by counting in ever finer ranges; infinity for k = 0."""
    if k == 0:
        return float("inf")
    column = keys.columns[0]
    low, high = keys.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        step = (high - low) / 1000
        if low + step <= low:
            break
        place = F.least(F.floor((F.col(column) - low) / step), F.lit(999)).cast("int")
        ranges = (keys.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .orderBy(F.desc("place")).collect())
        for row in ranges:
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n
        if len(ranges) == 1:
            break
    return low
