"""The product dimension equals the step-by-step version that forms every product x base-name pair,
on a made-up catalogue with hot keys: many empty SKUs with their own names, repeated names, unnamed
variants, missing and repeated price records."""
import random

from pyspark.sql import functions as F

from modaflow.operators import first_by_order, multiset_equal
from modaflow.plans.products import (
    attach_prices, base_products, category_first_word, dim_products, drop_catalog_junk, fill_prices_by_name,
    inherit_parent_names, split_sku,
)
from tests.shop_fixture import PRICE_DDL, PRODUCT_DDL


def brute_force(products, prices):
    split = split_sku(products)
    named = inherit_parent_names(split, base_products(split))
    priced = attach_prices(named, prices)
    order = F.struct(F.struct("pagina", "posicao"), F.col("_base_ord"), F.col("_price_ord"))
    filled = fill_prices_by_name(priced, "nome_produto", order).withColumn("_ord", order)
    first = first_by_order(filled, ["sku"], "_ord", ["id", "nome_produto", "removido", "tipo", "cor_estampa",
                                                     "numero_tamanho", "preco_cheio", "preco_promocional"])
    kept = drop_catalog_junk(first, tipo="tipo", sku="sku", nome="nome_produto")
    return kept.select(F.col("id").alias("id_produto"), "nome_produto", "removido",
                       F.col("tipo").alias("tipo_produto"), "cor_estampa", "numero_tamanho", "preco_cheio",
                       "preco_promocional", category_first_word("nome_produto").alias("categoria"))


def catalogue(seed, n=400):
    rng = random.Random(seed)
    names = ["Vestido Midi", "Blusa", "Saia DUPLICADO", None, "  Calça", "Short"]
    products, prices = [], []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            sku, name = None, f"Avulso {i}" if rng.random() < 0.7 else None  # hot empty SKU
        elif kind < 0.5:
            sku, name = f"B{rng.randint(0, 5)}", rng.choice(names)
        elif kind < 0.9:
            sku = f"B{rng.randint(0, 5)}-{rng.choice(['Azul', 'Rosa-Chá', ''])}-{rng.choice(['P', 'gg', '38', 'x'])}"
            name = rng.choice(names) if rng.random() < 0.2 else None
        else:
            sku, name = f"produto-rascunho-{i}", None
        tipo = rng.choice(["atributo", "atributo_opcao", "normal", None])
        uri = f"/api/v1/produto/{i}"
        products.append((i, name, tipo, sku, rng.random() < 0.1, uri, None, i // 20, i % 20))
        for k in range(rng.choice([0, 1, 1, 2])):
            cheio = rng.choice([None, f"{rng.randint(50, 200)}.90", "abc"])
            promo = rng.choice([None, None, f"{rng.randint(20, 49)}.5"])
            prices.append((10_000 + len(prices), uri, cheio, promo, None, len(prices) // 20, len(prices) % 20))
    return products, prices


def test_matches_brute_force(spark):
    for seed in (1, 2, 3):
        products, prices = catalogue(seed)
        p = spark.createDataFrame(products, PRODUCT_DDL).repartition(5)
        q = spark.createDataFrame(prices, PRICE_DDL).repartition(3)
        assert multiset_equal(dim_products(p, q), brute_force(p, q)), seed
