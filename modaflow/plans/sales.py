"""Sales reports over the order-line fact ``itens_pedidos`` and the typed order views.

All are plain group-bys (partial aggregation before the shuffle) or top-k
selections; revenue is summed in decimal and only converted at the end.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _year_month(col: str = "data_pedido"):
    return F.year(col).alias("ano"), F.month(col).alias("mes")


def monthly_revenue(fact: DataFrame, grain: str = "row") -> DataFrame:
    """``(ano, mes, receita_liquida)``: the order subtotal summed by calendar month.

    ``grain="row"`` sums over fact rows, so an order counts once per line and
    payment, as the forecast has always read it; ``grain="order"`` counts each
    order's subtotal once. A null date is its own group, sorted last.
    """
    src = fact
    if grain == "order":
        src = fact.select("id_pedido", "data_pedido", "valor_subtotal_pedido").distinct()
    elif grain != "row":
        raise ValueError(f"unknown grain {grain!r}")
    out = src.groupBy(*_year_month()).agg(F.sum("valor_subtotal_pedido").alias("receita_liquida"))
    return out.orderBy(F.asc_nulls_last("ano"), F.asc_nulls_last("mes"))


def monthly_order_revenue(orders: DataFrame, grain: str = "row") -> DataFrame:
    """What :func:`monthly_revenue` returns, from one row per order instead of the fact.

    ``orders`` has ``data_pedido``, ``valor_subtotal`` and ``linhas``, the order's number of fact rows.
    """
    times = F.col("linhas") if grain == "row" else F.lit(1)
    total = F.sum(F.col("valor_subtotal") * times.cast("decimal(10,0)")).cast("decimal(28,2)")
    out = orders.where(F.col("linhas") > 0).groupBy(*_year_month()).agg(total.alias("receita_liquida"))
    return out.orderBy(F.asc_nulls_last("ano"), F.asc_nulls_last("mes"))


def product_units(fact: DataFrame) -> DataFrame:
    """Per product id (null a group): the greatest name by binary order and the units sold.

    Units are summed per id and name first. A greatest text needs sorted rows, and this way
    only those few sums are sorted, not the fact.
    """
    named = fact.groupBy("id_produto", "nome_produto").agg(F.sum("qtd_produto").alias("total_vendido"))
    total = F.sum("total_vendido").cast(named.schema["total_vendido"].dataType)
    return named.groupBy("id_produto").agg(F.max("nome_produto").alias("nome_produto"), total.alias("total_vendido"))


def top_products(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with most units; null totals first, ties by id (null first)."""
    return product_units(fact).orderBy(F.desc_nulls_first("total_vendido"),
                                       F.asc_nulls_first("id_produto")).limit(n)


def top_products_by_category(units: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best sellers of each category, ranked 1..n by units, ties by id.

    The filter on ``row_number`` lets Spark cut each group to ``n`` rows before
    the shuffle (window group limit), so a large category never moves whole.
    """
    cats = products.where(F.col("categoria").isNotNull()).select("id_produto", "categoria")
    ranked = (units.where(F.col("id_produto").isNotNull() & F.col("total_vendido").isNotNull())
              .join(cats, "id_produto"))
    w = Window.partitionBy("categoria").orderBy(F.desc("total_vendido"), F.asc("id_produto"))
    return (ranked.withColumn("posicao", F.row_number().over(w)).where(F.col("posicao") <= n)
            .select("categoria", "posicao", "id_produto", "nome_produto", "total_vendido"))


def units_by_product_month(fact: DataFrame) -> DataFrame:
    return fact.groupBy("id_produto", *_year_month()).agg(
        F.sum("qtd_produto").alias("unidades"), F.count(F.lit(1)).alias("linhas"))


def revenue_by_category_month(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue (price times quantity) and units per category and month.

    The fact is summed per product and month before the join, so a best seller
    brings one row a month to it, however large the product dimension is.
    """
    sums = fact.groupBy("id_produto", *_year_month()).agg(
        F.sum(F.col("preco_produto") * F.col("qtd_produto")).alias("receita"),
        F.sum("qtd_produto").alias("unidades"))
    joined = sums.join(products.select("id_produto", "categoria"), "id_produto", "left")
    return joined.groupBy("categoria", "ano", "mes").agg(
        *[F.sum(name).cast(sums.schema[name].dataType).alias(name) for name in ("receita", "unidades")])


def revenue_by_payment_method(payments: DataFrame) -> DataFrame:
    """Amount paid per payment method and month, each payment once (payments carry their order's date)."""
    return payments.groupBy(F.col("forma_pagamento_nome").alias("forma_pagamento"), *_year_month()).agg(
        F.count(F.lit(1)).alias("pagamentos"), F.sum("valor").alias("valor"))


def customer_order_summary(headers: DataFrame) -> DataFrame:
    """Per customer (null a group): orders, first and last order time, total value."""
    return headers.groupBy("id_cliente").agg(
        F.count(F.lit(1)).alias("pedidos"), F.min("data_pedido").alias("primeiro"),
        F.max("data_pedido").alias("ultimo"), F.sum("valor_total").alias("valor"))


def customers_by_state(customers: DataFrame) -> DataFrame:
    return customers.groupBy("estado_cliente").agg(
        F.countDistinct("id_cliente").alias("clientes"), F.count(F.lit(1)).alias("linhas"))


def line_sums(lines: DataFrame) -> DataFrame:
    """Per order, the sum of its lines' ``preco_subtotal`` (null when none is known)."""
    return lines.groupBy("id_pedido").agg(F.sum("preco_subtotal").alias("soma_itens"))


def order_amount_check(orders: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from their lines' sum ``soma_itens``, or whose total differs
    from subtotal plus shipping minus discount. A null operand fails its test."""
    h = orders.withColumn(
        "esperado_total", F.col("valor_subtotal") + F.col("valor_envio") - F.col("valor_desconto"))
    items_ok = F.coalesce(F.col("soma_itens") == F.col("valor_subtotal"), F.lit(False))
    total_ok = F.coalesce(F.col("esperado_total") == F.col("valor_total"), F.lit(False))
    motivo = (F.when(~items_ok & ~total_ok, "ambos").when(~items_ok, "itens").otherwise("total"))
    return (h.where(~items_ok | ~total_ok)
            .select("id_pedido", "soma_itens", "valor_subtotal", "esperado_total", "valor_total",
                    motivo.alias("motivo")))


def landing_duplicates(details: DataFrame, retries: DataFrame) -> DataFrame:
    """Order numbers landed more than once across the first extract and the retry rounds."""
    both = (details.select("numero", F.lit(1).alias("_extrato"), F.lit(None).cast("bigint").alias("tentativa"))
            .unionByName(retries.select("numero", F.lit(0).alias("_extrato"), "tentativa"))
            .where(F.col("numero").isNotNull()))
    return (both.groupBy("numero").agg(
        F.count(F.lit(1)).alias("copias"), F.sum("_extrato").cast("bigint").alias("copias_extrato"),
        F.countDistinct("tentativa").alias("rodadas"))
        .where(F.col("copias") > 1))


def revenue_by_state_month(orders: DataFrame) -> DataFrame:
    """Orders, order revenue and shipping per delivery state and month, each order once.

    ``orders`` has one row per order with ``estado``, ``data_pedido``,
    ``valor_subtotal`` and ``valor_envio``; a null state or date is its own group.
    """
    out = orders.groupBy("estado", *_year_month()).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("valor_subtotal").alias("receita"),
        F.sum("valor_envio").alias("frete"))
    return out.withColumn("ticket_medio", F.try_divide(F.col("receita").cast("double"), F.col("pedidos")))


def repeat_customer_gaps(headers: DataFrame) -> DataFrame:
    """Customers with at least two dated orders: first and second order time and the days between.

    ``row_number() <= 2`` lets Spark keep two rows per customer on the map
    side (window group limit), so even the guest account, with a large share
    of all orders, moves only two rows per task into the shuffle.
    """
    dated = headers.where(F.col("id_cliente").isNotNull() & F.col("data_pedido").isNotNull())
    w = Window.partitionBy("id_cliente").orderBy("data_pedido", "id_pedido")
    firsts = dated.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 2)
    pairs = firsts.groupBy("id_cliente").agg(
        F.min_by("data_pedido", "_n").alias("primeiro"), F.max_by("data_pedido", "_n").alias("segundo"),
        F.count(F.lit(1)).alias("_k"))
    return (pairs.where(F.col("_k") == 2)
            .select("id_cliente", "primeiro", "segundo",
                    F.expr("timestampdiff(MICROSECOND, primeiro, segundo) / 86400000000D").alias("dias_ate_segundo")))


def size_mix_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold of each size and their share of the category, null categories and sizes being groups too.

    Units are summed per product before the join. Products that ``products`` lacks are left out.
    """
    units = fact.where("id_produto IS NOT NULL").groupBy("id_produto").agg(F.sum("qtd_produto").alias("unidades"))
    sizes = units.join(products.select("id_produto", "categoria", "numero_tamanho"), "id_produto")
    sizes = sizes.groupBy("categoria", "numero_tamanho").agg(F.sum("unidades").cast("decimal(28,3)").alias("unidades"))
    total = F.sum(F.col("unidades").cast("double")).over(Window.partitionBy("categoria"))
    return sizes.withColumn("participacao", F.try_divide(F.col("unidades").cast("double"), F.nullif(total, F.lit(0.0))))
