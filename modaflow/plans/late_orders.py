"""Adds late order documents to the stored order-line fact, without rebuilding it."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.plans.orders import fact_order_items
from modaflow.sources.sinks import append_table, scan_table


def _monthly(fact: DataFrame, suffix: str) -> DataFrame:
    """Orders and net revenue per month of the fact rows."""
    return fact.groupBy(F.year("data_pedido").alias("ano"), F.month("data_pedido").alias("mes")).agg(
        F.count_distinct("id_pedido").alias(f"pedidos_{suffix}"), F.sum("valor_subtotal_pedido").alias(f"receita_{suffix}"))


def merge_late_documents(spark: SparkSession, documents: DataFrame, table: str, work_path: str) -> DataFrame:
    """Appends the rows of those ``documents`` whose orders ``table`` lacks, and reports each month before and after.

    An order is stored whole or not at all, so merging the same documents again adds nothing. The new rows are written
    under ``work_path`` first: the append then only copies files, and the report reads what was added.
    Only the order numbers of the stored fact are read to find what is new.
    """
    stored = scan_table(spark, table)
    new = fact_order_items(documents).join(stored.select("id_pedido"), "id_pedido", "left_anti").select(stored.columns)
    new.write.mode("overwrite").parquet(f"{work_path}/novas")
    _monthly(stored, "antes").write.mode("overwrite").parquet(f"{work_path}/antes")
    new = spark.read.schema(stored.schema).parquet(f"{work_path}/novas")
    append_table(new, table)

    before, added = spark.read.parquet(f"{work_path}/antes"), _monthly(new, "novas")
    months = before.unionByName(added, allowMissingColumns=True).groupBy("ano", "mes").agg(
        *(F.sum(name).alias(name) for name in ("pedidos_antes", "pedidos_novas", "receita_antes", "receita_novas")))
    earlier = F.coalesce("pedidos_antes", F.lit(0).cast("bigint"))
    revenue = F.coalesce(F.col("receita_antes") + F.col("receita_novas"), "receita_antes", "receita_novas")
    return months.select("ano", "mes", earlier.alias("pedidos_antes"), (earlier + F.coalesce("pedidos_novas", F.lit(0))).alias("pedidos_depois"),
                         F.col("receita_antes").cast("decimal(28,2)").alias("receita_antes"), revenue.cast("decimal(28,2)").alias("receita_depois"))
