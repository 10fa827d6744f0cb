"""The table behind the sales dashboard: sales by month, state and category with all subtotals."""
from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modaflow.functions import id_from_uri_regex, parse_decimal
from modaflow.plans.orders import customer_and_time, only_fields
from modaflow.sources.sinks import stored


def cube_source() -> list[Column]:
    """What :func:`sales_cube` reads of an order document."""
    return [*customer_and_time(), F.col("endereco_entrega.estado").alias("estado"),
            only_fields("itens", "produto", "preco_venda", "quantidade")]


def sales_cube(docs: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue for every subset of month, delivery state and product category.

    ``por_mes``, ``por_estado`` and ``por_categoria`` tell which columns a row is grouped by, so an unknown value (null and true)
    differs from a subtotal (null and false). An order may span categories. It is counted at its first line where categories
    don't matter, and once per category elsewhere. Customers are the only distinct count of the cube. Each one's groups are
    found from their own rows, so only numbers per group are added up.
    """
    lines = docs.select("numero", "id_cliente", F.trunc("data_pedido", "month").alias("mes"), "estado", F.posexplode("itens").alias("at", "it"))
    lines = lines.select("numero", "id_cliente", "mes", "estado", "at", id_from_uri_regex("it.produto").alias("id_produto"),
                         parse_decimal("it.preco_venda").alias("preco"), parse_decimal("it.quantidade", 18, 3).alias("qtd"))
    sold = lines.join(products.select("id_produto", "categoria"), "id_produto", "left")
    orders = stored(sold.groupBy("numero", "id_cliente", "mes", "estado", "categoria").agg(
        F.count_if(F.col("at") == 0).alias("inicio"), F.sum("qtd").alias("unidades"), F.sum(F.col("preco") * F.col("qtd")).alias("receita")))

    by = {name: F.grouping(name) == 0 for name in ("mes", "estado", "categoria")}
    sums = orders.cube(*by).agg(
        *(used.alias(f"por_{name}") for name, used in by.items()),
        F.when(by["categoria"], F.count("*")).otherwise(F.sum("inicio")).alias("pedidos"),
        F.sum("unidades").cast("decimal(28,3)").alias("unidades"), F.sum("receita").cast("decimal(38,5)").alias("receita"))
    keys = [*(f"por_{name}" for name in by), *by]
    total = sums.unionByName(_customers_by_group(orders, list(by)), allowMissingColumns=True).groupBy(*keys).agg(
        F.max("pedidos").alias("pedidos"), F.coalesce(F.max("clientes"), F.lit(0)).cast("bigint").alias("clientes"),
        F.max("unidades").alias("unidades"), F.max("receita").alias("receita"))
    return total.select(*keys, "pedidos", "clientes", "unidades", "receita")


def _customers_by_group(orders: DataFrame, names: list[str]) -> DataFrame:
    """Distinct known customers for every subset of the columns ``names``."""
    def group(used: tuple[bool, ...]) -> Column:
        flags = [F.lit(flag).alias(f"por_{name}") for name, flag in zip(names, used)]
        return F.struct(*flags, *(F.when(F.lit(flag), F.col(name)).alias(name) for name, flag in zip(names, used)))

    seen = orders.where("id_cliente IS NOT NULL").select("id_cliente", *names).distinct().repartition("id_cliente")
    groups = seen.groupBy("id_cliente").agg(F.flatten(F.array(*(F.collect_set(group(used)) for used in product((True, False), repeat=len(names))))).alias("groups"))
    return groups.select(F.explode("groups").alias("found")).select("found.*").groupBy(*(f"por_{name}" for name in names), *names).agg(
        F.count("*").alias("clientes"))
