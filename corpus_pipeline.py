"""Prepares a training corpus: from raw documents to a deduplicated, clean mix of sources.

Each stage works on what the stage before it kept and writes its result, so a failed run
can go on from the last finished stage.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.llm import fair_queue, jaccard_tiles, line_runs, queries, string_tiling
from modaflow.llm.storage import stored
from modaflow.llm.text import keep_names


@keep_names
def _keep(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose id and text are among ``chosen`` (``doc_id``, ``text_hash``), or the others with ``left_anti``."""
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(chosen.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), how)


@keep_names
def _distinct_documents(docs: DataFrame) -> DataFrame:
    """One row for each id and text."""
    return docs.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).drop("_hash")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that resemble those labelled good and not toxic; texts without words go."""
    return _keep(docs, queries.draw_good_documents(docs, queries.table(spark, sf_dir, "labels")).where("kept"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the lines that ten or more documents share. Every document stays, with ``n_chars`` updated."""
    kept = line_runs.drop_shared_lines(docs, min_docs=10)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates, once."""
    groups = jaccard_tiles.near_duplicates(docs, words=5, percent=80)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = groups.groupBy("group").agg(F.min(order).alias("first")).select("first.doc_id", "first.text_hash")
    return _distinct_documents(_keep(docs, first))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops every document that contains most of a benchmark item."""
    leaks = string_tiling.benchmark_leaks(docs, queries.table(spark, sf_dir, "benchmark"))
    return _keep(docs, leaks.select("doc_id", "text_hash").distinct(), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of the mix, with ``copies``, how often each is to be read, and the ``taken`` words."""
    mixed = fair_queue.fair_mix(docs, queries.word_count("text")).where("copies > 0")
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


STAGES = [
    ("quality classifier", select_quality),
    ("line deduplication", drop_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of the folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
