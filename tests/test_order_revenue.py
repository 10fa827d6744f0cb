"""Monthly revenue from counts per order equals that from the order-line fact."""
from decimal import Decimal

import pytest

from modaflow.plans import orders, sales
from modaflow.sources.scans import DOCUMENT_SCHEMA


@pytest.mark.parametrize("grain, january", [("row", "60.00"), ("order", "20.00")])
def test_counts_give_the_revenue_of_the_fact(spark, grain, january):
    # Made-up orders: lines and payments may be missing, empty or hold nulls.
    line, payment = {"quantidade": "1"}, {"id": 1}
    rows = [(1, "2024-01-05T10:00:00", "10.00", [line, line], [payment, payment]), (2, "2024-01-06T10:00:00", "10.00", [line, None], None),
            (3, "2024-01-07T10:00:00", "99.00", None, [payment]), (4, "2024-02-01T10:00:00", "99.00", [], [payment]),
            (5, None, "7.00", [line], []), (6, "2024-03-01T10:00:00", None, [line], [None])]
    names = ("numero", "data_criacao", "valor_subtotal", "itens", "pagamentos")
    docs = spark.createDataFrame([dict(zip(names, row)) for row in rows], DOCUMENT_SCHEMA)
    found = [tuple(row) for row in sales.monthly_order_revenue(docs.select("numero", *orders.fact_row_counts()), grain).collect()]
    assert found == [(2024, 1, Decimal(january)), (2024, 3, None), (None, None, Decimal("7.00"))]
    assert found == [tuple(row) for row in sales.monthly_revenue(orders.fact_order_items(docs), grain).collect()]
