"""Market feeds: the competitor catalogue and the marketplace order lines, both kept as text.

Headers are normalized, Brazilian money and Portuguese month names are parsed
with column expressions, and "first" follows file order (file, then row),
captured at the scan as ``_file`` and ``_row``.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.functions import date_from_parts, month_name_to_number, normalize_header, normalize_headers, parse_brl
from modaflow.operators import union_batches

AMOUNT_COLUMNS = ("soma_de_preco_real", "soma_de_preco_frete_real")


def header_table(named: dict[str, list[str]]) -> list[tuple[str, int, str, str]]:
    """``(tabela, posicao, original, normalizado)`` for the columns of each named table."""
    rows = []
    for table, columns in named.items():
        normalized = [normalize_header(c) for c in columns]
        if len(set(normalized)) != len(normalized):
            raise ValueError(f"normalized headers of {table} collide: {normalized}")
        rows += [(table, i, c, n) for i, (c, n) in enumerate(zip(columns, normalized))]
    return rows


def competitor_prices(raw: DataFrame) -> DataFrame:
    """The competitor price fact: normalized headers, every column text but ``price_brl``."""
    df = normalize_headers(raw)
    return df.withColumn("price_brl", parse_brl("price_brl"))


def competitor_price_by_category(prices: DataFrame) -> DataFrame:
    return prices.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("produtos"), F.count("price_brl").alias("com_preco"),
        F.min("price_brl").alias("preco_min"), F.max("price_brl").alias("preco_max"),
        F.avg(F.col("price_brl").cast("double")).alias("preco_medio"))


def shop_vs_competitor(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean shop list price against mean competitor price, per category both sell."""
    shop = (products.where(F.col("categoria").isNotNull() & F.col("preco_cheio").isNotNull())
            .groupBy("categoria").agg(F.avg(F.col("preco_cheio").cast("double")).alias("preco_loja")))
    comp = (prices.where(F.col("categoria").isNotNull() & F.col("price_brl").isNotNull())
            .groupBy("categoria").agg(F.avg(F.col("price_brl").cast("double")).alias("preco_concorrente")))
    return shop.join(comp, "categoria").withColumn(
        "razao", F.try_divide(F.col("preco_loja"), F.nullif(F.col("preco_concorrente"), F.lit(0.0))))


def amounts(lines: DataFrame) -> DataFrame:
    """``(linha, valor, frete)`` parsed from the money texts."""
    return lines.select("linha", parse_brl("soma_de_preco_real").alias("valor"),
                        parse_brl("soma_de_preco_frete_real").alias("frete"))


def amount_errors(lines: DataFrame) -> DataFrame:
    """Money texts that are present but unreadable, one row per line and column."""
    stacked = lines.select("linha", F.explode(F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col(c).alias("texto")) for c in AMOUNT_COLUMNS])).alias("a"))
    return (stacked.select("linha", "a.coluna", "a.texto")
            .where(F.col("texto").isNotNull() & parse_brl("texto").isNull()))


def month_numbers(lines: DataFrame, fold: bool = False) -> DataFrame:
    return lines.select("mes").distinct().withColumn("mes_num", month_name_to_number("mes", fold))


def line_dates(lines: DataFrame, fold: bool = False) -> DataFrame:
    return lines.select("linha", date_from_parts("ano", month_name_to_number("mes", fold), "dia")
                        .alias("data_pedido"))


def is_delivered(col: str = "situacao_pedido"):
    """Status equals ``delivered`` after lower-casing, with no trimming."""
    return F.coalesce(F.lower(F.col(col)) == "delivered", F.lit(False))


def market_orders(lines: DataFrame, fold_months: bool = False) -> DataFrame:
    """One row per delivered order: first non-null customer, date, state and city (file order),
    summed value and freight (0 when none), item count and average ticket per item."""
    order = F.struct("_file", "_row")
    typed = (lines.where(is_delivered())
             .where(F.col("id_pedido").isNotNull())
             .select("id_pedido", "id_cliente", "id_produto",
                     date_from_parts("ano", month_name_to_number("mes", fold_months), "dia").alias("data_pedido"),
                     F.col("estado_cliente").alias("estado"), F.col("cidade_cliente").alias("cidade"),
                     parse_brl("soma_de_preco_real").alias("_valor"),
                     parse_brl("soma_de_preco_frete_real").alias("_frete"),
                     order.alias("_ord")))
    firsts = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_ord"))).alias(c)
              for c in ("id_cliente", "data_pedido", "estado", "cidade")]
    out = typed.groupBy("id_pedido").agg(
        *firsts,
        F.coalesce(F.sum("_valor"), F.lit(0).cast("decimal(28,2)")).alias("valor_total"),
        F.coalesce(F.sum("_frete"), F.lit(0).cast("decimal(28,2)")).alias("frete_total"),
        F.count("id_produto").alias("qtd_itens"))
    ticket = F.when(F.col("qtd_itens") > 0, F.col("valor_total").cast("double") / F.col("qtd_itens"))
    return out.withColumn("ticket_medio", ticket)


def control_totals(facts: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(tabela, linhas, valor)``: rows of each fact and the sum of its amount column, 0 without any."""
    parts = [fact.agg(F.lit(name).alias("tabela"), F.count("*").alias("linhas"),
                      F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)").alias("valor")) for name, (fact, amount) in facts.items()]
    return union_batches(*parts)


def market_revenue_by_state_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("estado", F.year("data_pedido").alias("ano"), F.month("data_pedido").alias("mes")).agg(
        F.count(F.lit(1)).alias("pedidos"), F.sum("valor_total").alias("receita"),
        F.sum("frete_total").alias("frete"))



def orders_by_state_status(lines: DataFrame) -> DataFrame:
    """Marketplace orders and line value per customer state and order status (lower-cased and
    trimmed), with each status's share of the state's orders. An order counts once per status it
    shows; null state or status is its own group."""
    typed = lines.select(F.col("estado_cliente").alias("estado"),
                         F.trim(F.lower(F.col("situacao_pedido"))).alias("situacao"), "id_pedido",
                         parse_brl("soma_de_preco_real").alias("_valor"))
    per = typed.groupBy("estado", "situacao").agg(
        F.count_distinct("id_pedido").alias("pedidos"), F.sum("_valor").alias("valor"))
    totals = typed.groupBy("estado").agg(F.count_distinct("id_pedido").alias("_total"))
    joined = per.join(totals, per["estado"].eqNullSafe(totals["estado"]), "left").drop(totals["estado"])
    return joined.select("estado", "situacao", "pedidos", "valor",
                         F.try_divide(F.col("pedidos").cast("double"), F.col("_total")).alias("participacao"))
