"""The corpus operators applied to the tables of a folder, over all their rows and whole texts."""
from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from modaflow.llm import (byte_bpe, collocations, contextual_pii, divergence, fair_queue, hyper_language,
                          jaccard_tiles, line_runs, passage_chains, recurrent_lm, resampling, string_tiling)
from modaflow.llm.text import row_function


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` of the folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_count(text: str) -> Column:
    """Number of words in a text column, 0 for null."""
    return row_function(lambda value: (len(value.encode("utf-8", "replace").split()) if value else 0,), "n long")(text)["n"]


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share: line counts and hash of the rest."""
    kept = line_runs.drop_shared_lines(table(spark, tables_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 per cent similar or more."""
    groups = jaccard_tiles.near_duplicates(table(spark, tables_dir, "documents"), words=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix with source weights 5, 2, 1 takes, repeating none over three times."""
    mixed = fair_queue.fair_mix(table(spark, tables_dir, "documents").select("doc_id", "source", "text"), word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those with a known one."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out(4, 2))
    prototypes = hyper_language.language_prototypes(docs.where(~F.col("held_out")))
    return hyper_language.identify_language(docs, prototypes).select("doc_id", "held_out", "lang_pred", "score")


def draw_good_documents(docs: DataFrame, labels: DataFrame, max_labels: int = 50_000) -> DataFrame:
    """Verdict on each document by its likeness to those that ``labels`` call good and not toxic.

    At most ``max_labels`` good documents, picked by a hash of their ids, make up the target.
    """
    good = labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("_good")).distinct()
    good = good.orderBy(F.xxhash64("_good"), "_good").limit(max_labels)
    marked = docs.select("doc_id", "text").join(F.broadcast(good), F.col("doc_id") == F.col("_good"), "left")
    return resampling.resample(docs, resampling.importance_weights(
        marked.select("text", F.col("_good").isNotNull().alias("wanted"))))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by their likeness to those labelled good and not toxic."""
    drawn = draw_good_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    return drawn.select("doc_id", "log_weight", "kept")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rule failures and divergence from the language references for each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return divergence.judge_documents(docs, divergence.language_references(docs)).drop("text", "lang")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, a hash of the fixed patterns' spans, and all spans."""
    found = contextual_pii.find_personal_data(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in contextual_pii.KINDS),
                        F.sha2(contextual_pii.spans_text("base"), 256).alias("base_sha256"),
                        contextual_pii.spans_text("spans").alias("spans"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain most of a benchmark item, with the item."""
    return string_tiling.benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("text_hash")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one, edits included."""
    return passage_chains.shared_passages(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document, under token frequencies and under a recurrent model."""
    return recurrent_lm.score_documents(table(spark, tables_dir, "documents").withColumn("held_out", _held_out(5, 1)))


@F.arrow_udf(StringType())
def _ids_sha256(ids: pa.Array) -> pa.Array:
    return pa.array([None if part is None else hashlib.sha256(part.astype("<u4").tobytes()).hexdigest() for part in byte_bpe.id_lists(ids)],
                    pa.string())


def token_digests(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and hash of each document's tokens, and hash of the text that they decode to.

    ``ranks_path`` defaults to the vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names.
    """
    tokens = byte_bpe.ByteBpe(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = table(spark, tables_dir, "documents").select("doc_id", tokens.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _ids_sha256("ids").alias("ids_sha256"),
                       F.sha2(tokens.decode("ids"), 256).alias("decoded_sha256"))


def top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    return collocations.collocations(table(spark, tables_dir, "documents"))
