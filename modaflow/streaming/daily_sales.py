"""Orders and net revenue per day, kept current while order documents land.

The stream remembers every order number it has seen, without a time limit, so copies that land months apart count
once. Each micro-batch adds its new orders to the totals of the batch before and writes them as a version of its own,
so a batch that runs again after a failure replaces its version instead of counting twice.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.functions import parse_decimal, parse_iso_timestamp
from modaflow.sources.sinks import path_exists, replace_table

DAILY_DDL = "dia date, pedidos bigint, receita decimal(28,2)"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_orders(documents: DataFrame) -> DataFrame:
    """Day and subtotal of each order, at its first document only."""
    rows = documents.where("numero IS NOT NULL").select("numero", parse_iso_timestamp("data_criacao").cast("date").alias("dia"),
                                                        parse_decimal("valor_subtotal").alias("valor"))
    return rows.dropDuplicates(["numero"])


def latest_daily_sales(spark: SparkSession, versions: str, before: int | None = None) -> DataFrame:
    """The newest version of the totals, or the newest older than batch ``before``."""
    if not path_exists(spark, versions):
        return spark.createDataFrame([], DAILY_DDL)
    found = spark.read.schema(f"{DAILY_DDL}, batch bigint").parquet(versions)
    found = found if before is None else found.where(F.col("batch") < before)
    newest = found.agg(F.max("batch")).first()[0]
    return found.where(F.col("batch") == F.lit(newest)).drop("batch")


def run_daily_sales(documents: DataFrame, versions: str, checkpoint: str, table: str) -> None:
    """Drains the document stream and keeps ``table`` up to date after every micro-batch.

    The order numbers seen are kept in a state store on disk, so memory does not limit how many there are.
    """
    spark = documents.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("dia").agg(F.count("*").alias("pedidos"), F.sum("valor").alias("receita"))
        both = latest_daily_sales(spark, versions, before=batch_id).unionByName(added)
        totals = both.groupBy("dia").agg(F.sum("pedidos").alias("pedidos"), F.sum("receita").cast("decimal(28,2)").alias("receita"))
        totals.coalesce(1).write.mode("overwrite").parquet(f"{versions}/batch={batch_id}")
        replace_table(spark.read.schema(DAILY_DDL).parquet(f"{versions}/batch={batch_id}"), table)

    earlier = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = (new_orders(documents).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        spark.conf.set(_STATE_STORE, earlier)
