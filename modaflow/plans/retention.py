"""How customers come back: monthly cohorts, and scores for marketing."""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modaflow.operators.ranks import rows_before
from modaflow.sources.sinks import materialize


def cohort_retention(headers: DataFrame) -> DataFrame:
    """Share of the customers won in each month who ordered again so many months later.

    Orders are reduced to one row per customer and month before the shuffle, so the guest account brings no more rows than there
    are months.
    """
    dated = headers.where("id_cliente IS NOT NULL AND data_pedido IS NOT NULL")
    active = dated.select("id_cliente", F.trunc("data_pedido", "month").alias("mes")).distinct()
    active = active.withColumn("coorte", F.min("mes").over(Window.partitionBy("id_cliente")))
    months = (F.year("mes") - F.year("coorte")) * 12 + F.month("mes") - F.month("coorte")
    found = active.groupBy("coorte", months.alias("meses")).agg(F.count("*").alias("ativos"))
    size = F.max(F.when(F.col("meses") == 0, F.col("ativos"))).over(Window.partitionBy("coorte"))
    found = found.withColumn("clientes", size)
    return found.select("coorte", "meses", "clientes", "ativos", (F.col("ativos") / F.col("clientes")).alias("retencao"))


def score_rfm(orders: DataFrame) -> DataFrame:
    """Each customer's score from 1 to 5 for how recently, how often and for how much they ordered.

    ``orders`` has ``id_cliente``, ``data_pedido`` and ``valor_total``. A score is 1 plus the whole part of five times the share of
    customers who are strictly worse, so equal customers score the same.
    """
    dated = orders.where("id_cliente IS NOT NULL AND data_pedido IS NOT NULL")
    customers = materialize(dated.groupBy("id_cliente").agg(
        F.max(F.to_date("data_pedido")).alias("ultimo"), F.count("*").alias("pedidos"),
        F.coalesce(F.sum("valor_total"), F.lit(0)).cast("decimal(28,2)").alias("valor")))
    newest, total = customers.agg(F.max("ultimo"), F.count("*")).first()
    scored = customers
    for measure, score in (("ultimo", "nota_recencia"), ("pedidos", "nota_frequencia"), ("valor", "nota_valor")):
        share = F.floor(F.col("before") * 5 / F.lit(max(total, 1)).cast("decimal(20,0)"))
        scored = scored.join(rows_before(customers, measure).select(measure, (share + 1).cast("int").alias(score)), measure)
    return scored.select("id_cliente", F.datediff(F.lit(newest), "ultimo").alias("dias"), "pedidos", "valor",
                         "nota_recencia", "nota_frequencia", "nota_valor")
