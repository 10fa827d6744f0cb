"""The nightly shop refresh: reconcile, rebuild the three shop tables, stage, load, report.

Restart-safe by construction: every write is a full replace of its own
folder or table, so a rerun (or a restart after a stop at any point) leaves
the same tables and counts; nothing is appended.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.operators import count_rows
from modaflow.plans.customers import dim_customers
from modaflow.plans.orders import delivery_addresses, fact_order_items
from modaflow.plans.products import dim_products
from modaflow.plans.reconcile import reconcile, reconciled_documents
from modaflow.sources.sinks import replace_table, stage_tables

SHOP_TABLES = ("clientes", "produtos", "itens_pedidos")


def build_shop_tables(docs: DataFrame, customers: DataFrame, products: DataFrame,
                      prices: DataFrame) -> dict[str, DataFrame]:
    """The three shop tables from a reconciled document set and the catalogue records."""
    return {
        "clientes": dim_customers(customers, delivery_addresses(docs)),
        "produtos": dim_products(products, prices),
        "itens_pedidos": fact_order_items(docs),
    }


def nightly_refresh(spark: SparkSession, summaries: DataFrame, details: DataFrame, retries: DataFrame,
                    customers: DataFrame, products: DataFrame, prices: DataFrame, work_path: str,
                    namespace: str = "default", max_rounds: int = 5) -> DataFrame:
    """Runs the whole refresh and returns ``(tabela, linhas)`` load counts.

    The reconciled documents and the round table are written under
    ``work_path`` first, which cuts the lineage: the three builds read the
    written documents rather than re-running the reconciliation.
    """
    rounds = reconcile(summaries, details, retries, max_rounds)
    rounds.write.mode("overwrite").parquet(f"{work_path}/rodadas")
    rounds = spark.read.parquet(f"{work_path}/rodadas")
    docs = reconciled_documents(details, retries, rounds)
    docs.write.mode("overwrite").parquet(f"{work_path}/documentos")
    docs = spark.read.schema(details.schema).parquet(f"{work_path}/documentos")

    built = build_shop_tables(docs, customers, products, prices)
    staged = stage_tables(built, f"{work_path}/stage")
    loaded = {name: replace_table(df, f"{namespace}.{name}") for name, df in staged.items()}

    missing = rounds.where(F.col("rodada").isNull())
    return count_rows([("resumos", summaries), ("faltantes", missing)]
                      + [(name, loaded[name]) for name in SHOP_TABLES])
