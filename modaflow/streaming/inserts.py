"""Insert audit log and running per-order insert counts.

Both read the insert feed as a file stream, run with ``availableNow`` (drain
what has landed, then stop) and keep their progress in a checkpoint, so a
restart resumes after the last committed micro-batch: no input row is
processed twice or skipped.

The audit log writes each micro-batch into its own folder ``batch=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output instead
of appending a copy. Ids are ``batch_id * 2**40``, plus ``feed * 2**32``, plus a dense
position within the batch: unique over the log of up to 256 feeds, rising with later
batches of a feed, gaps allowed.

The per-order counts are a stateful aggregation in update mode keyed by
(order, insert batch): each micro-batch emits only the pairs it changed,
written to ``batch=<id>``; reading takes each pair's latest row and sums per
order.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from modaflow.sources.sinks import path_exists

INSERT_SCHEMA = StructType([
    StructField("lote", LongType()), StructField("seq", LongType()), StructField("id_pedido", LongType()),
    StructField("id_cliente", LongType()), StructField("id_produto", LongType()),
    StructField("inserted_at", TimestampNTZType()),
])

BATCH_STRIDE = 1 << 40
FEED_STRIDE = 1 << 32
LOG_DDL = "id BIGINT, pedido_id BIGINT, cliente_id BIGINT, data_log TIMESTAMP_NTZ"


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` that match ``file_glob``, as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_insert_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The insert feed as a stream."""
    return read_stream(spark, folder, INSERT_SCHEMA, file_glob, max_files_per_trigger)


def audit_batch(batch: DataFrame, batch_id: int, feed: int = 0) -> DataFrame:
    """Log rows for one micro-batch: ``(id, pedido_id, cliente_id, data_log)``.

    Positions are dense within the batch without a global sort: per-partition
    row counts (one row per partition) give each partition's offset.
    """
    tagged = batch.select(F.col("id_pedido").alias("pedido_id"), F.col("id_cliente").alias("cliente_id"),
                          F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mono"))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select((F.lit(batch_id * BATCH_STRIDE + feed * FEED_STRIDE) + F.col("_offset") + local).alias("id"),
                    "pedido_id", "cliente_id", F.localtimestamp().alias("data_log")))


def run_insert_audit_log(inserts: DataFrame, log_path: str, checkpoint: str, feed: int = 0) -> None:
    """Drains the insert stream into the audit log folder (one sub-folder per micro-batch)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            audit_batch(cached, batch_id, feed).write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        finally:
            cached.unpersist()

    query = (inserts.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def feed_number(spark: SparkSession, log_root: str, feed: str) -> int:
    """Number of a feed in the log below ``log_root``: its own from before, or the next free one."""
    if not path_exists(spark, log_root):
        return 0
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_root)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop_path)
    names = [entry.getPath().getName() for entry in files]
    known = {name.partition("=")[2].partition("-")[2]: int(name.partition("=")[2].partition("-")[0])
             for name in names if name.startswith("feed=")}
    number = known.get(feed, max(known.values(), default=-1) + 1)
    if number >= BATCH_STRIDE // FEED_STRIDE:
        raise ValueError(f"{log_root} already holds {number} feeds")
    return number


def register_log(spark: SparkSession, table: str, log_root: str) -> DataFrame:
    """The table over all feeds and batches of the log, also after a restart and before the first row."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({LOG_DDL}, feed STRING, batch BIGINT) USING parquet "
              f"PARTITIONED BY (feed, batch) LOCATION '{log_root}'")
    spark.sql(f"MSCK REPAIR TABLE {table}")
    return spark.table(table)


def run_inserts_per_order(inserts: DataFrame, out_path: str, checkpoint: str) -> None:
    """Maintains, per order and insert batch (``lote``), the inserted rows and the latest insert time.

    State is one small row per (order, batch), never a growing set, so even an
    order with a huge share of the feed keeps bounded state per key.
    """
    counts = inserts.groupBy("id_pedido", "lote").agg(
        F.count(F.lit(1)).alias("linhas"), F.max("inserted_at").alias("ultimo"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    query = (counts.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest_per_order(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-order values: rows, distinct batches and latest insert time.

    Each (order, batch) pair takes its row from the latest micro-batch that
    changed it; the per-order totals are then a plain aggregate.
    """
    rows = spark.read.parquet(out_path)
    latest = (rows.groupBy("id_pedido", "lote")
              .agg(F.max_by(F.struct("linhas", "ultimo"), "batch").alias("_v"))
              .select("id_pedido", "lote", "_v.*"))
    return latest.groupBy("id_pedido").agg(
        F.sum("linhas").alias("linhas"), F.count(F.lit(1)).alias("lotes"), F.max("ultimo").alias("ultimo"))
