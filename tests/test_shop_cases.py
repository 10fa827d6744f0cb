"""Hand-worked shop cases: reconciliation, fact fan-out, revenue, best sellers, dimensions."""
from decimal import Decimal

import pytest

from modaflow import jobs
from tests.shop_fixture import write_shop_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop_tables(spark, str(tmp_path_factory.mktemp("shop")))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_reconcile_rounds(spark, shop):
    assert rows(jobs.reconcile_order_details(spark, shop), "numero", "rodada") == [
        (1, 0), (2, 0), (3, 0), (4, 0), (5, 2)]
    assert rows(jobs.missing_order_details(spark, shop), "numero") == [(5,)]
    assert rows(jobs.retry_worklist(spark, shop), "pagina", "posicao") == [(1, 5)]


def test_summaries(spark, shop):
    got = rows(jobs.scan_order_pages_job(spark, shop), "pagina", "posicao", "numero")
    assert got == sorted([(1, 0, 1), (1, 1, 2), (1, 2, 3), (1, 3, None), (1, 4, 4), (1, 5, 5), (2, 0, 3),
                          (2, 1, None)], key=repr)
    assert len(jobs.valid_order_summaries(spark, shop).collect()) == 7
    assert rows(jobs.distinct_listed_orders(spark, shop), "numero") == [(1,), (2,), (3,), (4,), (5,)]


def test_fact_fan_out(spark, shop):
    fact = jobs.build_order_items_fact(spark, shop)
    assert fact.count() == 7
    per_order = rows(fact.groupBy("id_pedido").count(), "id_pedido", "count")
    assert per_order == [(1, 4), (2, 1), (4, 1), (5, 1)]
    assert jobs.order_items_single_payment(spark, shop).count() == 5
    no_payment = fact.where("id_pedido = 2").first()
    assert no_payment["forma_pagamento"] is None
    assert fact.where("id_pedido = 4").first()["id_produto"] is None


def test_monthly_revenue(spark, shop):
    assert rows(jobs.monthly_revenue(spark, shop), "ano", "mes", "receita_liquida") == [
        (2024, 1, Decimal("450.00")), (2024, 2, Decimal("40.00"))]
    assert rows(jobs.monthly_revenue_per_order(spark, shop), "ano", "mes", "receita_liquida") == [
        (2024, 1, Decimal("150.00")), (2024, 2, Decimal("40.00"))]
    assert rows(jobs.forecast_series(spark, shop), "y") == [(4.0,), (45.0,)]


def test_best_sellers(spark, shop):
    top = [(r["id_produto"], r["total_vendido"]) for r in jobs.top_selling_products(spark, shop).collect()]
    assert top == [(11, Decimal("5.000")), (12, Decimal("5.000")), (None, Decimal("1.000"))]


def test_customers(spark, shop):
    got = rows(jobs.build_customer_dimension(spark, shop), "id_cliente", "cidade_cliente")
    assert got == [(1, "Santos"), (2, "Olinda"), (3, "Natal"), (4, None)]
    strict = rows(jobs.customers_strict_null_cpf(spark, shop), "id_cliente", "cidade_cliente")
    assert strict == [(1, "Santos"), (2, "Olinda"), (3, None), (4, None)]
    assert len(jobs.customers_with_address(spark, shop).collect()) == 5


def test_products(spark, shop):
    got = rows(jobs.build_product_dimension(spark, shop), "id_produto", "nome_produto", "cor_estampa",
               "numero_tamanho", "preco_cheio", "preco_promocional", "categoria")
    assert got == sorted([
        (1, "Vestido Midi", None, None, Decimal("100.00"), Decimal("80.00"), "Vestido"),
        (2, "Vestido Midi", "Azul", "m", Decimal("100.00"), Decimal("80.00"), "Vestido"),
        (6, None, None, None, None, None, None),
        (8, "Vestido Midi", None, None, Decimal("120.00"), Decimal("90.00"), "Vestido"),
    ], key=repr)


def test_nightly_refresh_is_rerunnable(spark, shop):
    first = dict(rows(jobs.nightly_shop_refresh(spark, shop), "tabela", "linhas"))
    second = dict(rows(jobs.nightly_shop_refresh(spark, shop), "tabela", "linhas"))
    assert first == second == {"resumos": 8, "faltantes": 0, "clientes": 4, "produtos": 4, "itens_pedidos": 7}
    assert spark.table("itens_pedidos").count() == 7


def test_stage_round_trip(spark, shop):
    got = rows(jobs.stage_shop_tables(spark, shop), "tabela", "linhas", "igual")
    assert got == [("clientes", 4, True), ("itens_pedidos", 7, True), ("produtos", 4, True)]


def test_order_amount_check(spark, shop):
    # Every made-up order has shipping 5.00 but total = subtotal, so all fail the total test;
    # order 3 has no lines and order 1 has lines summing to 20 against 100.
    got = dict(rows(jobs.order_amount_check(spark, shop), "id_pedido", "motivo"))
    assert got[1] == "ambos" and got[3] == "ambos" and got[2] == "ambos"


def test_revenue_by_state_month(spark, shop):
    got = rows(jobs.revenue_by_state_month(spark, shop), "estado", "ano", "mes", "pedidos", "receita")
    assert got == sorted([("SP", 2024, 1, 2, Decimal("150.00")), ("SP", 2024, 2, 2, Decimal("80.00")),
                          (None, 2024, 2, 1, Decimal("30.00"))], key=repr)


def test_repeat_customer_gaps(spark, shop):
    (r,) = jobs.repeat_customer_gaps(spark, shop).collect()
    assert r["id_cliente"] == 100 and str(r["primeiro"]) == "2024-01-10 10:00:00"
    assert abs(r["dias_ate_segundo"] - (10 + 0.5 / 86400)) < 1e-9


def test_forecast_accuracy_laws(spark, data_dir):
    import math
    import os
    out = jobs.forecast_accuracy_by_category(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert out
    per_cat = {}
    for r in out:
        assert math.isfinite(r["yhat"]) and abs(r["erro_abs"] - abs(r["y"] - r["yhat"])) < 1e-6 * max(1, abs(r["y"]))
        per_cat[r["categoria"]] = per_cat.get(r["categoria"], 0) + 1
    assert max(per_cat.values()) <= 6


def test_conflicting_price_records(spark):
    from modaflow.plans.products import conflicting_price_records
    # Made-up price records: product 1 agrees with itself, product 2 disagrees on the list price,
    # product 3 on the promotion (null against a value), product 4 has one record.
    prices = spark.createDataFrame([
        ("/p/1", "10.00", None), ("/p/1", "10.0", None), ("/p/2", "10.00", "5.00"), ("/p/2", "12.00", "5.00"),
        ("/p/3", "9.00", None), ("/p/3", "9.00", "7.00"), ("/p/4", "1.00", None),
    ], "produto string, cheio string, promocional string")
    got = rows(conflicting_price_records(prices), "produto", "registros", "cheio_difere", "promocional_difere")
    assert got == [("/p/2", 2, True, False), ("/p/3", 2, False, True)]


def test_forecast_accuracy_by_state_laws(spark, data_dir):
    import math
    import os
    out = jobs.forecast_accuracy_by_state(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert out
    counts = {}
    for r in out:
        assert math.isfinite(r["yhat"]) and abs(r["erro_abs"] - abs(r["y"] - r["yhat"])) < 1e-6 * max(1, abs(r["y"]))
        counts[r["estado"]] = counts.get(r["estado"], 0) + 1
    assert max(counts.values()) <= 6
