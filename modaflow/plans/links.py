"""Checks that what the order-line fact refers to is in the warehouse."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.operators import union_batches


def missing_links(fact: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(tabela, id, linhas, pedidos, ultimo)``: ids in the fact that a table lacks, with the rows and orders that a join would lose.

    ``tables`` gives each table and its id column, named alike in the fact. A null id is missing everywhere. The fact is
    summed by order and id, then by id, before it meets the table, so a best seller is one row.
    """
    found = []
    for name, (table, key) in tables.items():
        orders = fact.groupBy(F.col(key).alias("id"), "id_pedido").agg(F.count("*").alias("linhas"), F.max("data_pedido").alias("ultimo"))
        sums = orders.groupBy("id").agg(F.sum("linhas").alias("linhas"), F.count("id_pedido").alias("pedidos"), F.max("ultimo").alias("ultimo"))
        missing = sums.join(table.select(F.col(key).alias("id")), "id", "left_anti")
        found.append(missing.select(F.lit(name).alias("tabela"), "id", "linhas", "pedidos", "ultimo"))
    return union_batches(*found)
