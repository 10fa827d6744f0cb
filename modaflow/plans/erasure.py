"""Erases customers from the stored order documents and warehouse tables, and leaves sales as they are."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modaflow.operators import union_batches
from modaflow.plans.orders import customer_id
from modaflow.sources.sinks import replace_table, scan_table


def _marked(rows: DataFrame, key: Column, wanted: DataFrame, name: str) -> DataFrame:
    """``rows`` with the flag ``name``: whether ``key`` is in the one column of ``wanted``. A null key never is.

    Those who ask are few beside the stored rows, so their keys go to every task and the rows stay where they are.
    """
    found = wanted.toDF("_key").where("_key IS NOT NULL").distinct().withColumn(name, F.lit(True))
    joined = rows.join(F.broadcast(found), key == F.col("_key"), "left").drop("_key")
    return joined.withColumn(name, F.coalesce(name, F.lit(False)))


def erase_stored_customers(spark: SparkSession, requests: DataFrame, work_path: str, documents: str = "documentos",
                           customers: str = "clientes", fact: str = "itens_pedidos") -> DataFrame:
    """Erases the customers in ``requests`` (column ``id_cliente``) from three stored tables; reports the rows and changes of each.

    - ``customers`` loses their rows.
    - ``fact`` keeps its rows without their id.
    - ``documents`` of their orders lose customer and delivery address. Other people's orders that went to an address with one of their CPFs
      lose that address.

    The new versions are written under ``work_path`` before any table is replaced. The customer table, which knows the CPFs, comes last.
    So a run that was cut short can be repeated, and repeating a finished one changes nothing.
    """
    ids = requests.select("id_cliente")
    stored = {name: scan_table(spark, name) for name in (documents, fact, customers)}
    people = _marked(stored[customers], F.col("id_cliente"), ids, "_changed")

    docs = _marked(stored[documents], customer_id(), ids, "_own")
    docs = _marked(docs, F.col("endereco_entrega.cpf"), people.where("_changed").select("cpf"), "_address")
    docs = docs.withColumn("_changed", F.col("_own") | F.col("_address"))
    docs = docs.withColumns({"cliente": F.when(~F.col("_own"), F.col("cliente")),
                             "endereco_entrega": F.when(~F.col("_changed"), F.col("endereco_entrega"))})
    lines = _marked(stored[fact], F.col("id_cliente"), ids, "_changed")
    lines = lines.withColumn("id_cliente", F.when(~F.col("_changed"), F.col("id_cliente")))

    reports, erased = [], {}
    for name, rows in ((documents, docs), (fact, lines), (customers, people)):
        path = f"{work_path}/{name}"
        rows = rows.where("NOT _changed") if name == customers else rows
        rows.select(*stored[name].columns, "_changed").write.mode("overwrite").parquet(path)
        erased[name] = spark.read.parquet(path)
    removed = stored[customers].count() - erased[customers].count()
    for name, rows in erased.items():
        changed = F.lit(removed).cast("bigint") if name == customers else F.count_if("_changed")
        reports.append(rows.agg(F.lit(name).alias("tabela"), F.count("*").alias("linhas"), changed.alias("alteradas")))
    for name, rows in erased.items():
        replace_table(rows.drop("_changed"), name)
    return union_batches(*reports)
