"""Where the shop and the marketplace sell, city by city."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.functions.titles import plain_words
from modaflow.sources.sinks import materialize


def compare_cities(shop: DataFrame, market: DataFrame) -> DataFrame:
    """Orders of both sides per state and city, their shares of all orders, and the ratio of the shares.

    Each side has one row per order with ``estado`` and ``cidade``. Cities are compared without case, accents and spacing. Orders without
    a state or city count nowhere. They are summed by the city as written first, so each spelling is read once.
    """
    sides = [side.groupBy("estado", "cidade").agg(F.count("*").alias(name))
             for side, name in ((shop, "pedidos_loja"), (market, "pedidos_mercado"))]
    written = sides[0].unionByName(sides[1], allowMissingColumns=True).where("estado IS NOT NULL AND cidade IS NOT NULL")
    orders = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("pedidos_loja", "pedidos_mercado")]
    cities = materialize(written.withColumn("cidade", plain_words("cidade")).where("cidade != ''").groupBy("estado", "cidade").agg(*orders))

    totals = cities.agg(F.sum("pedidos_loja"), F.sum("pedidos_mercado")).first()
    shares = [F.try_divide(F.col(name).cast("double"), F.lit(float(total or 0)))
              for name, total in zip(("pedidos_loja", "pedidos_mercado"), totals)]
    return cities.select("*", shares[0].alias("parte_loja"), shares[1].alias("parte_mercado"), F.try_divide(*shares).alias("indice"))
