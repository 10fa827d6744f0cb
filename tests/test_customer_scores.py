"""Scores of customers: repeat purchases learned from the past alone, and odd order histories."""
import datetime as dt
import random
from modaflow.plans.repeat_purchase import score_repeat_purchase
from modaflow.plans.retention import score_rfm

DDL = "id_cliente long, data_pedido timestamp_ntz"


def test_frequent_customers_score_higher(spark):
    # Made-up customers: even ids order about monthly, odd ids once.
    rng = random.Random(9)
    start = dt.datetime(2023, 1, 1)
    rows = [(i, start + dt.timedelta(days=rng.randrange(600))) for i in range(1, 300, 2)]
    rows += [(i, start + dt.timedelta(days=30 * k + rng.randrange(30))) for i in range(0, 300, 2) for k in range(20)]
    scores, report = score_repeat_purchase(spark.createDataFrame(rows + [(None, start), (5000, None)], DDL))
    found = {r.id_cliente: r.chance for r in scores.collect()}
    assert set(found) == {i for i, _ in rows} and all(0 <= chance <= 1 for chance in found.values())
    assert min(found[i] for i in range(0, 300, 2)) > sum(found[i] for i in range(1, 300, 2)) / 150
    assert report.first().auc > 0.9 and report.first().clientes > 20


def test_chances_without_differing_outcomes(spark):
    day = dt.datetime(2024, 1, 1)
    for rows, size in (([], 0), ([(1, day)], 1), ([(1, day), (2, day), (3, day + dt.timedelta(days=400))], 3),
                       ([(i, day + dt.timedelta(days=d)) for i in range(20) for d in (0, 100)], 20)):
        scores, report = score_repeat_purchase(spark.createDataFrame(rows, DDL))
        chances = [r.chance for r in scores.collect()]
        assert len(chances) == size and all(chance is not None and 0 <= chance <= 1 for chance in chances)
        assert report.first().auc is None


def test_scores_of_no_customers(spark):
    assert score_rfm(spark.createDataFrame([], DDL + ", valor_total decimal(18,2)")).collect() == []
