"""Which listed orders lack a landed document, and the reconciled document set.

The live extract fetched missing orders again in up to five rounds. Here the
rounds have already landed as ``order_retries`` rows tagged with ``tentativa``,
so the round-by-round loop becomes one aggregation: an order is completed by
the earliest round that returned it. All steps are keyed by ``numero`` and
share one hash partitioning, so the joins reuse the aggregations' shuffles.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modaflow.operators import distinct_keys, missing_keys


def listed_orders(summaries: DataFrame) -> DataFrame:
    """Distinct non-null order numbers the listing announces."""
    return distinct_keys(summaries, "numero")


def valid_summaries(summaries: DataFrame) -> DataFrame:
    """Summaries that can be fetched or counted: an order number, or a non-empty URI."""
    uri = F.col("resource_uri")
    return summaries.where(F.col("numero").isNotNull() | (uri.isNotNull() & (uri != "")))


def missing_details(summaries: DataFrame, details: DataFrame) -> DataFrame:
    """Listed order numbers with no document in ``details``."""
    return missing_keys(summaries, details.where(F.col("numero").isNotNull()), "numero")


def retry_worklist(summaries: DataFrame, missing: DataFrame) -> DataFrame:
    """The summary rows whose order is still missing (repeats kept)."""
    return summaries.join(missing.select("numero"), "numero", "left_semi").select(*summaries.columns)


def reconcile(summaries: DataFrame, details: DataFrame, retries: DataFrame,
              max_rounds: int = 5) -> DataFrame:
    """``(numero, rodada)`` per listed order: 0 when the first extract has it, else the
    earliest retry round (1..``max_rounds``) that returned it, else null (still missing)."""
    listed = listed_orders(summaries)
    landed = distinct_keys(details, "numero").withColumn("_landed", F.lit(0).cast("bigint"))
    retried = (retries.where(F.col("numero").isNotNull() & F.col("tentativa").between(1, max_rounds))
               .groupBy("numero").agg(F.min("tentativa").alias("_round")))
    return (listed.join(landed, "numero", "left").join(retried, "numero", "left")
            .select("numero", F.coalesce("_landed", "_round").alias("rodada")))


def reconciled_documents(details: DataFrame, retries: DataFrame, rounds: DataFrame,
                         columns: list[str | Column] | None = None, deduplicate: bool = True) -> DataFrame:
    """First-extract documents (one per numero) plus, for each order completed by a retry round,
    that round's document.

    Copies of one order are identical, so one per numero is a plain
    ``distinct`` over the kept columns: a hash aggregate whose map side already
    collapses copies, even when one order was landed very many times. With
    ``columns``, names or expressions, only ``numero`` and those are read,
    shuffled and returned, so each view moves no more than it needs. ``deduplicate=False``
    keeps landed copies, for consumers whose result does not change with them
    (a minimum over order numbers), and saves the shuffle.
    """
    cols = ["numero"] + [c for c in (columns or details.columns) if isinstance(c, Column) or c != "numero"]
    first = details.where(F.col("numero").isNotNull()).select(*cols)
    chosen = rounds.where(F.col("rodada") >= 1).select("numero", F.col("rodada").alias("tentativa"))
    recovered = retries.join(chosen, ["numero", "tentativa"], "left_semi").select(*cols)
    docs = first.unionByName(recovered)
    return docs.distinct() if deduplicate else docs
