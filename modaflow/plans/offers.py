"""The shop's prices among competitor offers with a similar title."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.functions.titles import title_words
from modaflow.sources.sinks import materialize


def _rare_first(titles: DataFrame) -> DataFrame:
    """``(title, words)`` with each word as ``(number of titles that have it, word)``, rarest first."""
    words = titles.select("title", F.explode(title_words("title")).alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("n"))
    return words.join(frequency, "word").groupBy("title").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("words"))


def similar_titles(left: DataFrame, right: DataFrame, percent: int = 50) -> DataFrame:
    """Pairs ``(title, other)`` of titles that share at least ``percent`` per cent of all different words in the two.

    ``left`` and ``right`` have one text column ``title``. Two such titles must have a word in common among the rarest of each, so
    many as could be missed and still leave enough. Only these are looked up, so a word that all titles have
    pairs nothing on its own, except titles that hardly have another. A pair counts at its rarest common word, hence once.
    """
    words = materialize(_rare_first(left.unionByName(right).where("title IS NOT NULL").distinct()))
    needed = F.ceil(F.size("words") * F.lit(percent) / 100)
    rare = words.withColumn("rare", F.slice("words", F.lit(1), (F.size("words") - needed + 1).cast("int")))
    sides = [rare.join(side.distinct(), "title", "left_semi").select(F.explode("rare").alias("word"), F.struct("title", "words", "rare").alias(name))
             for side, name in ((left, "l"), (right, "r"))]
    sizes = [F.size("l.words"), F.size("r.words")]
    pairs = sides[0].join(sides[1], "word").where((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
                                                  & (F.array_min(F.array_intersect("l.rare", "r.rare")) == F.col("word")))
    common = F.size(F.array_intersect("l.words", "r.words"))
    return pairs.where(100 * common >= percent * (sizes[0] + sizes[1] - common)).select(F.col("l.title").alias("title"), F.col("r.title").alias("other"))


def price_among_offers(products: DataFrame, offers: DataFrame) -> DataFrame:
    """Each product's list price against the offers with a similar title: their number, least and mean price.

    ``products`` is the product dimension and ``offers`` the competitor price fact. Offers without a price don't count, and a
    SKU counts once. Equal titles are compared once: offers are summed by title before, and products get the sums of theirs.
    """
    priced = offers.where("price_brl IS NOT NULL").groupBy("sku").agg(F.min(F.struct("nome_do_produto", "price_brl")).alias("o")).select("o.*")
    by_title = priced.groupBy(F.col("nome_do_produto").alias("other")).agg(
        F.count("*").alias("n"), F.min("price_brl").alias("least"), F.sum("price_brl").alias("total"))
    pairs = similar_titles(products.select(F.col("nome_produto").alias("title")), by_title.select(F.col("other").alias("title")))
    found = pairs.join(by_title, "other").groupBy("title").agg(
        F.sum("n").alias("ofertas"), F.min("least").alias("preco_min"),
        (F.sum("total").cast("double") / F.sum("n")).alias("preco_medio"))
    shop = products.select("id_produto", "nome_produto", F.col("preco_cheio").alias("preco_loja"))
    named = shop.where("nome_produto IS NOT NULL").join(found, F.col("nome_produto") == F.col("title"), "left").drop("title")
    rows = named.unionByName(shop.where("nome_produto IS NULL"), allowMissingColumns=True)
    return rows.select("id_produto", "nome_produto", "preco_loja", F.coalesce("ofertas", F.lit(0).cast("bigint")).alias("ofertas"),
                       "preco_min", "preco_medio", F.try_divide(F.col("preco_loja").cast("double"), F.nullif("preco_medio", F.lit(0.0))).alias("razao"))
