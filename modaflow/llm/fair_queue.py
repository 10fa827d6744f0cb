"""Mixing sources to target weights by weighted fair queueing."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import keep_names

#: Rows that one window partition holds on average.
_ROWS_PER_RANGE = 50_000


def capped_targets(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Shares of ``sum(sizes)`` by weight, none above ``max_repeats`` times its own size.

    What a capped source cannot take goes to the others by weight, until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_, left = [i for i, size in enumerate(sizes) if size > 0], float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        capped = [i for i in open_ if left * weights[i] / total > max_repeats * sizes[i]]
        if not capped:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in capped:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in capped)
        open_ = [i for i in open_ if i not in set(capped)]
    return targets


@keep_names
def fair_mix(docs: DataFrame, size: Column, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
             seed: int = 17) -> DataFrame:
    """Takes documents so that each source's words come near its target, in an order that mixes them.

    Sources, ordered by code point with null last, get ``weights`` in turn and share the total
    size of ``docs``; no source passes ``max_repeats`` times its own size. Each source lists its
    documents in a shuffled order, again and again up to ``max_repeats`` times. A document's
    virtual finish time is the source's words so far divided by the source's target, where a document
    counts as finished once half of it is served; so no source is off by more than half a document.
    All sources have served their targets, together the total size, at time 1, and there the mix ends.

    Returns the rows of ``docs``, range-sorted by ``finish``, their first finish time, with ``size``,
    ``source_size``, ``target`` and ``copies``, how often the mix takes the document (0 for none); existing
    columns of these names are replaced. Documents without words are never taken and have a null
    ``finish``. Equal rows are taken together, equally often. The order depends on ``doc_id``, the text and
    ``seed`` only, so reruns agree. An empty table stays empty.

    Only one row per source comes to the driver, as the weights are a list of sources. Running
    sums go through ranges of the shuffled order, so a source that holds most rows is spread out.
    """
    queue = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("_text"), size.cast("long").alias("size"))
                   .groupBy("doc_id", "source", "_text").agg(F.sum("size").alias("_words"), F.first("size").alias("size"))
                   .withColumn("_order", F.xxhash64("doc_id", "_text", F.lit(seed))))
    sources = (queue.groupBy("source").agg(F.sum("_words").alias("source_size"), F.count("*").alias("rows")).collect())
    sources.sort(key=lambda row: (row.source is None, row.source or ""))
    targets = capped_targets([row.source_size for row in sources],
                             [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(row.source, row.source_size, target) for row, target in zip(sources, targets)],
        "_source string, source_size long, target double")

    served = _running_sums(queue, sum(row.rows for row in sources) // _ROWS_PER_RANGE + 1)
    served = served.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    middle = F.col("_sum") - F.col("_words") / 2
    times = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    served = served.select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_from"), F.col("_text").alias("_hash"), "size", "source_size", "target",
        F.when(F.col("_words") > 0, middle / F.col("target")).alias("finish"),
        F.when(F.col("_words") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), times))).otherwise(0).cast("long").alias("copies"))
    rows = docs.drop("size", "source_size", "target", "finish", "copies").withColumn("_text", F.xxhash64("text"))
    same = (F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_from")) & (F.col("_text") == F.col("_hash")))
    return rows.join(served.hint("merge"), same).drop("_text", "_doc", "_from", "_hash").orderBy("finish")


def _running_sums(queue: DataFrame, ranges: int) -> DataFrame:
    """``queue`` with ``_sum``, the words of its source up to and with each row.

    The order is cut into ``ranges``. Sums of whole ranges are added up first, so no task orders a whole source.
    """
    queue = queue.withColumn("_range", F.floor((F.col("_order") + F.lit(2.0 ** 63)) / (2.0 ** 64 / ranges)))
    before = Window.partitionBy("_of").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source", "_range").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    offsets = (queue.groupBy(F.col("source").alias("_of"), F.col("_range").alias("_part")).agg(F.sum("_words").alias("_part_sum"))
               .withColumn("_before", F.coalesce(F.sum("_part_sum").over(before), F.lit(0))))
    return (queue.withColumn("_within", F.sum("_words").over(within))
            .join(offsets, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_part")))
            .withColumn("_sum", F.col("_before") + F.col("_within")))
