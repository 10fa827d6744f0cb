"""The product dimension ``produtos`` and its steps.

Step order matters and follows the shop's rules: fill empty SKUs, split SKUs,
inherit base-product names, attach prices, fill prices by name, keep the first
row per SKU, then drop junk. Junk rows can therefore donate names and prices
and can win a SKU before being dropped. "First" follows catalogue order
``(pagina, posicao)``, then the matched base row, then the price record, so
every pick is deterministic. The single steps are exposed one by one; the
dimension itself is computed from per-product and per-base aggregates so its
cost stays linear in the catalogue.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modaflow.functions import category_first_word, parse_decimal, sku_parts
from modaflow.operators import first_by_order, first_non_null_by_group

PRODUCT_COLUMNS = [
    "id_produto", "nome_produto", "removido", "tipo_produto", "cor_estampa", "numero_tamanho",
    "preco_cheio", "preco_promocional", "categoria",
]


def split_sku(products: DataFrame) -> DataFrame:
    """Adds ``sku`` (null as ''), ``todos_sku`` (base), ``cor_estampa`` and ``numero_tamanho``."""
    filled = F.coalesce(F.col("sku"), F.lit(""))
    with_parts = products.select(*[filled.alias("sku") if c == "sku" else F.col(c) for c in products.columns],
                                 sku_parts(filled).alias("_parts"))
    return with_parts.select(*products.columns, F.col("_parts.base").alias("todos_sku"),
                             F.col("_parts.colour").alias("cor_estampa"), F.col("_parts.size").alias("numero_tamanho"))


def base_products(split: DataFrame, name_col: str = "nome") -> DataFrame:
    """Distinct ``(todos_sku, nome_produto)`` of rows with neither colour nor size, with the
    catalogue position ``_base_ord`` of the first row carrying that pair."""
    bases = split.where(F.col("cor_estampa").isNull() & F.col("numero_tamanho").isNull())
    return bases.groupBy("todos_sku", F.col(name_col).alias("nome_produto")).agg(
        F.min(F.struct("pagina", "posicao")).alias("_base_ord"))


def inherit_parent_names(split: DataFrame, bases: DataFrame) -> DataFrame:
    """Each product left-joined on its base SKU to the base products; a null name takes the
    base name. A base with several names gives one row per name."""
    b = bases.select(F.col("todos_sku").alias("_base"), F.col("nome_produto").alias("_base_nome"),
                     "_base_ord")
    joined = split.join(b, split["todos_sku"] == b["_base"], "left").drop("_base")
    return joined.withColumn("nome_produto", F.coalesce(F.col("nome"), F.col("_base_nome")))


def attach_prices(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join on ``resource_uri = produto``; one row per matching price record."""
    p = prices.select(F.col("produto").alias("_uri"),
                      parse_decimal("cheio").alias("preco_cheio"),
                      parse_decimal("promocional").alias("preco_promocional"),
                      F.struct(F.col("pagina"), F.col("posicao")).alias("_price_ord"))
    return products.join(p, products["resource_uri"] == p["_uri"], "left").drop("_uri")


def fill_prices_by_name(df: DataFrame, name_col: str, order: Column,
                        price_cols: tuple[str, ...] = ("preco_cheio", "preco_promocional")) -> DataFrame:
    """Each null price takes the first non-null price of that column among rows with the same
    non-null name, column by column (later rows donate too).

    The donors are one aggregate row per name (partial aggregation, so a very
    common name is reduced before the shuffle), joined back on the name; rows
    with a null name bypass the join.
    """
    named = df.where(F.col(name_col).isNotNull())
    donors = first_non_null_by_group(named.withColumn("_fill_ord", order), [name_col], "_fill_ord", list(price_cols))
    donors = donors.select(F.col(name_col).alias("_donor_name"), *[F.col(c).alias(f"_donor_{c}") for c in price_cols])
    filled = named.join(donors, F.col(name_col) == F.col("_donor_name"), "left")
    for c in price_cols:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.col(f"_donor_{c}")))
    return filled.select(df.columns).unionByName(df.where(F.col(name_col).isNull()))


def junk_mask(tipo: str = "tipo", sku: str = "sku", nome: str = "nome") -> Column:
    """True for simple-type, duplicated and draft products; null fields never make a row junk."""
    t, s, n = F.col(tipo), F.col(sku), F.col(nome)
    return (F.coalesce(t == "normal", F.lit(False))
            | F.coalesce(s.ilike("%duplicado%"), F.lit(False))
            | F.coalesce(n.ilike("%duplicado%"), F.lit(False))
            | F.coalesce(s.ilike("%produto-rascunho%"), F.lit(False)))


def drop_catalog_junk(df: DataFrame, tipo: str = "tipo", sku: str = "sku", nome: str = "nome") -> DataFrame:
    return df.where(~junk_mask(tipo, sku, nome))


def _price_summary(prices: DataFrame) -> DataFrame:
    """Per product URI: the first price record's prices, and the first non-null value of each price."""
    p = prices.select(F.col("produto").alias("_uri"), parse_decimal("cheio").alias("cheio"),
                      parse_decimal("promocional").alias("promo"),
                      F.struct(F.col("pagina"), F.col("posicao")).alias("_price_ord"))
    return p.groupBy("_uri").agg(
        F.min_by(F.struct("cheio", "promo"), "_price_ord").alias("_first_price"),
        F.min_by("cheio", F.when(F.col("cheio").isNotNull(), F.col("_price_ord"))).alias("_any_cheio"),
        F.min_by("promo", F.when(F.col("promo").isNotNull(), F.col("_price_ord"))).alias("_any_promo"))


def dim_products(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Builds ``produtos``: one row per SKU, junk removed.

    Equal to running the steps row by row (inherit names, attach prices, fill
    by name, keep the first row per SKU, drop junk), but without ever forming
    the product x base-name pairs: a base SKU with many names (all empty SKUs
    share one) would otherwise multiply its products quadratically.

    - The first row of a SKU is its first product in catalogue order, with
      that product's first base name and first price record.
    - A name's price donor is the first product in catalogue order that
      carries the name and has a price: its own name, or, for an unnamed
      product, any name of its base SKU. Per base SKU only the first unnamed
      product with a price matters, so donors come from one row per product
      and one row per (base, name), never from pairs.
    """
    split = split_sku(products.select("*", F.struct("pagina", "posicao").alias("_pord")))
    bases = base_products(split)
    first_base = first_by_order(bases, ["todos_sku"], "_base_ord", ["nome_produto"]).select(
        F.col("todos_sku").alias("_b"), F.col("nome_produto").alias("_first_base_name"))
    summary = _price_summary(prices)
    rows = split.join(summary, split["resource_uri"] == summary["_uri"], "left").drop("_uri")

    # Donor candidates: (name, catalogue order, value) for each price column.
    named = rows.where(F.col("nome").isNotNull()).select(
        F.col("nome").alias("_name"), "_pord", "_any_cheio", "_any_promo")
    unnamed = rows.where(F.col("nome").isNull())
    best_unnamed = unnamed.groupBy("todos_sku").agg(
        *[F.min_by(F.struct(F.col("_pord"), F.col(c)), F.when(F.col(c).isNotNull(), F.col("_pord"))).alias(c)
          for c in ("_any_cheio", "_any_promo")])
    base_names = bases.where(F.col("nome_produto").isNotNull()).select("todos_sku", F.col("nome_produto").alias("_name"))
    via_base = base_names.join(best_unnamed, "todos_sku")
    candidates = named.select("_name", *[F.struct(F.col("_pord"), F.col(c)).alias(c) for c in ("_any_cheio", "_any_promo")]) \
        .unionByName(via_base.select("_name", "_any_cheio", "_any_promo"))
    donors = candidates.groupBy("_name").agg(*[
        F.min_by(F.col(f"{c}.{c}"), F.when(F.col(f"{c}.{c}").isNotNull(), F.col(f"{c}._pord"))).alias(f"_donor{c}")
        for c in ("_any_cheio", "_any_promo")])

    first = first_by_order(rows, ["sku"], "_pord",
                           ["id", "nome", "todos_sku", "removido", "tipo", "cor_estampa", "numero_tamanho",
                            "_first_price"])
    first = (first.join(first_base, first["todos_sku"] == first_base["_b"], "left")
             .withColumn("nome_produto", F.coalesce(F.col("nome"), F.col("_first_base_name"))))
    filled = first.join(donors, first["nome_produto"] == donors["_name"], "left")
    kept = drop_catalog_junk(filled, tipo="tipo", sku="sku", nome="nome_produto")
    return kept.select(
        F.col("id").alias("id_produto"), "nome_produto", "removido", F.col("tipo").alias("tipo_produto"),
        "cor_estampa", "numero_tamanho",
        F.coalesce(F.col("_first_price.cheio"), F.col("_donor_any_cheio")).alias("preco_cheio"),
        F.coalesce(F.col("_first_price.promo"), F.col("_donor_any_promo")).alias("preco_promocional"),
        category_first_word("nome_produto").alias("categoria"),
    )


def conflicting_price_records(prices: DataFrame) -> DataFrame:
    """Products whose price records disagree: more than one record for the URI and more than one
    distinct list or promotional price among them (null counts as a value)."""
    p = prices.select("produto", parse_decimal("cheio").alias("cheio"), parse_decimal("promocional").alias("promo"))
    grouped = p.groupBy("produto").agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_distinct(F.coalesce(F.col("cheio").cast("string"), F.lit("\u0000"))).alias("_cheios"),
        F.count_distinct(F.coalesce(F.col("promo").cast("string"), F.lit("\u0000"))).alias("_promos"),
        F.min("cheio").alias("cheio_min"), F.max("cheio").alias("cheio_max"))
    return (grouped.where((F.col("registros") > 1) & ((F.col("_cheios") > 1) | (F.col("_promos") > 1)))
            .select("produto", "registros", "cheio_min", "cheio_max",
                    (F.col("_cheios") > 1).alias("cheio_difere"), (F.col("_promos") > 1).alias("promocional_difere")))


def price_history(prices: DataFrame) -> DataFrame:
    """The first price record of each product and every later one that changes its list or promotional price.

    Records follow page, position and id. Prices are compared as numbers, null as a value of its own, with the record just before,
    so a price that comes back is a change again. ``versao`` numbers the rows of a product from 1.
    """
    in_order = Window.partitionBy("produto").orderBy("pagina", "posicao", "id")
    records = prices.select("produto", "pagina", "posicao", "id", parse_decimal("cheio").alias("preco_cheio"),
                            parse_decimal("promocional").alias("preco_promocional"))
    records = records.select("*", F.row_number().over(in_order).alias("_n"), F.lag("preco_cheio").over(in_order).alias("cheio_anterior"),
                             F.lag("preco_promocional").over(in_order).alias("promocional_anterior"))
    same = F.col("preco_cheio").eqNullSafe(F.col("cheio_anterior")) & F.col("preco_promocional").eqNullSafe(F.col("promocional_anterior"))
    changes = records.where((F.col("_n") == 1) | ~same)
    return changes.select("produto", F.row_number().over(in_order).cast("bigint").alias("versao"), "pagina", "posicao", "preco_cheio",
                          "preco_promocional", "cheio_anterior", "promocional_anterior")
