"""Dashboard subtotals and city shares on hand-worked orders."""
import datetime as dt
from decimal import Decimal

from modaflow import jobs
from modaflow.plans.cities import compare_cities
from modaflow.plans.dashboard import cube_source, sales_cube
from tests.shop_fixture import write_shop_tables

PLACES = "estado string, cidade string"


def test_subtotals_count_orders_and_customers_once(spark, scratch_dir):
    rows = jobs.sales_dashboard_cube(spark, write_shop_tables(spark, scratch_dir)).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in rows}
    assert len(found) == len(rows)
    # Orders 1, 2, 4 and 5 have lines, all of customer 100 at 10.00 apiece; none of their products is in the catalogue.
    assert found[False, False, False, None, None, None] == (4, 1, Decimal(8), Decimal(80))
    assert found[False, False, True, None, None, None] == (4, 1, Decimal(8), Decimal(80))
    assert found[True, False, False, dt.date(2024, 1, 1), None, None] == (2, 1, Decimal(6), Decimal(60))
    assert found[False, True, False, None, "SP", None] == (3, 1, Decimal(7), Decimal(70))
    assert found[False, True, False, None, None, None] == (1, 1, Decimal(1), Decimal(10))


def test_customers_are_not_repeated_for_each_subtotal(spark, scratch_dir):
    tables = write_shop_tables(spark, scratch_dir)
    cube = sales_cube(jobs.documents(spark, tables, cube_source()), jobs._dim_products(spark, tables))
    expands = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert expands and not any("id_cliente" in line for line in expands)


def test_cities_are_compared_without_case_accents_and_spacing(spark):
    shop = [("SP", "SÃO  PAULO "), ("SP", "sao paulo"), ("SP", "Santos"), ("RJ", "Sao Paulo"), (None, "Santos"), ("SP", " "), ("SP", None)]
    market = [("SP", "São Paulo"), ("MG", "Ibiá"), ("sp", "Santos"), ("SP", "\t")]
    rows = compare_cities(*(spark.createDataFrame(side, PLACES) for side in (shop, market))).collect()
    found = {(r.estado, r.cidade): tuple(r)[2:] for r in rows}
    assert found == {
        ("SP", "sao paulo"): (2, 1, 2 / 4, 1 / 3, (2 / 4) / (1 / 3)), ("SP", "santos"): (1, 0, 1 / 4, 0.0, None),
        ("RJ", "sao paulo"): (1, 0, 1 / 4, 0.0, None), ("MG", "ibia"): (0, 1, 0.0, 1 / 3, 0.0), ("sp", "santos"): (0, 1, 0.0, 1 / 3, 0.0)}


def test_a_side_without_orders_has_no_share(spark):
    none = spark.createDataFrame([], PLACES)
    assert compare_cities(none, none).collect() == []
    row = compare_cities(spark.createDataFrame([("SP", "Santos")], PLACES), none).first()
    assert (row.pedidos_loja, row.pedidos_mercado, row.parte_loja, row.parte_mercado, row.indice) == (1, 0, 1.0, None, None)
