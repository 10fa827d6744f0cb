"""Pairs of products in orders, and offers with similar titles, against plain versions."""
import itertools
import random
import re
import unicodedata
from decimal import Decimal
from modaflow.plans.offers import price_among_offers


def words(title):
    plain = "".join(c for c in unicodedata.normalize("NFKD", title or "") if not unicodedata.category(c).startswith("M")).lower()
    return frozenset(re.findall(r"[^\W_]+", plain))


def test_offers_with_similar_titles(spark):
    # Made-up titles: "vestido" is in most of them, accents, case and order vary.
    rng = random.Random(6)
    stock = ["vestido", "Vestído", "midi", "longo", "azul", "FLORAL", "manga", "²", "saia", "renda"]

    def title():
        return rng.choice([" ", ", ", "-"]).join(["vestido", *rng.choices(stock, k=rng.randint(0, 5))])
    products = [(i, title(), Decimal(rng.randint(1, 90)), "x") for i in range(120)] + [(200, None, Decimal(5), "x"), (201, " - ", None, "x")]
    offers = [(f"s{i}", title(), Decimal(rng.randint(0, 90)) if rng.random() < 0.9 else None, "y") for i in range(150)]
    offers += offers[:10] + [("s900", None, Decimal(1), "y"), ("s901", "!!", Decimal(1), "y")]
    found = price_among_offers(
        spark.createDataFrame(products, "id_produto long, nome_produto string, preco_cheio decimal(18,2), title string"),
        spark.createDataFrame(offers, "sku string, nome_do_produto string, price_brl decimal(18,2), title string"))
    rows = {r.id_produto: r for r in found.collect()}
    assert len(rows) == len(products)
    for product, name, price, _ in products:
        own = words(name)
        near = [cost for _, other, cost, _ in set(offers) if cost is not None and own and 2 * len(own & words(other)) >= len(own | words(other))]
        row = rows[product]
        assert (row.ofertas, row.preco_min, row.preco_loja) == (len(near), min(near, default=None), price)
        mean = float(sum(near)) / len(near) if near else None
        assert row.preco_medio is None if mean is None else abs(row.preco_medio - mean) < 1e-9
        assert (row.razao is None) if not mean or price is None else abs(row.razao - float(price) / mean) < 1e-9
