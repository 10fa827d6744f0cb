"""Chance that a customer orders again soon, learned from what followed earlier orders."""
from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modaflow.sources.sinks import materialize

FEATURES = ["log_orders", "log_recent", "log_days_since", "log_days_known", "log_gap"]


def describe_customers(orders: DataFrame, until: dt.datetime) -> DataFrame:
    """What is known of each customer at a time, from the orders up to it alone."""
    past = orders.where(F.col("data_pedido") <= F.lit(until).cast("timestamp_ntz"))
    recent = F.col("data_pedido") > F.lit(until - dt.timedelta(days=180)).cast("timestamp_ntz")
    known = past.groupBy("id_cliente").agg(F.count("*").alias("pedidos"), F.count_if(recent).alias("recent"),
                                           F.min("data_pedido").alias("primeiro"), F.max("data_pedido").alias("ultimo"))

    def days(earlier: str, later: Column) -> Column:
        return F.datediff(later, F.col(earlier)).cast("double")
    now = F.lit(until).cast("timestamp_ntz")
    gap = days("primeiro", F.col("ultimo")) / F.greatest(F.col("pedidos") - 1, F.lit(1))
    return known.select("id_cliente", "pedidos", "ultimo", F.log1p("pedidos").alias("log_orders"), F.log1p("recent").alias("log_recent"),
                        F.log1p(days("ultimo", now)).alias("log_days_since"), F.log1p(days("primeiro", now)).alias("log_days_known"),
                        F.log1p(gap).alias("log_gap"))


def score_repeat_purchase(orders: DataFrame, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Each customer's chance to order again within ``days`` of the latest order of all, and a report on the model.

    ``orders`` has ``id_cliente`` and ``data_pedido``; rows without either are left out. The model learns at a time ``days`` before the latest
    order: customers as known then, against whether an order followed. A fifth of the customers, by a hash of their ids, is kept out of the
    learning. The report has the number of those, how many ordered again, and ``auc``, the chance that one who did has a higher
    score than one who did not (null if all did alike). Without any customer to learn from, every chance is 0.5.
    """
    orders = materialize(orders.where("id_cliente IS NOT NULL AND data_pedido IS NOT NULL").select("id_cliente", "data_pedido"))
    latest = orders.agg(F.max("data_pedido")).first()[0] or dt.datetime(1970, 1, 1)
    then = latest - dt.timedelta(days=days)
    came_back = orders.where(F.col("data_pedido") > F.lit(then).cast("timestamp_ntz")).select("id_cliente").distinct().withColumn("label", F.lit(1.0))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    past = describe_customers(orders, then).join(came_back, "id_cliente", "left").fillna(0.0, ["label"])
    past = materialize(past.withColumn("held", F.pmod(F.xxhash64("id_cliente"), F.lit(5)) == 0))
    learned, held = (vectors.transform(past.where(rows)) for rows in ("NOT held", "held"))

    current = describe_customers(orders, latest)
    if learned.isEmpty():
        scores, auc = current.withColumn("chance", F.lit(0.5)), None
    else:
        model = LogisticRegression(regParam=0.001).fit(learned)
        scores = model.transform(vectors.transform(current)).withColumn("chance", vector_to_array("probability")[1])
        both = held.select("label").distinct().count() == 2
        auc = BinaryClassificationEvaluator().evaluate(model.transform(held)) if both else None
    report = held.agg(F.lit(then).cast("timestamp_ntz").alias("corte"), F.count("*").alias("clientes"),
                      F.coalesce(F.sum("label"), F.lit(0)).cast("bigint").alias("voltaram"), F.lit(auc).cast("double").alias("auc"))
    return scores.select("id_cliente", "pedidos", "ultimo", "chance"), report
