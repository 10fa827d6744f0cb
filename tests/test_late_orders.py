"""Late orders are merged into the stored fact once; daily sales follow the documents as they land."""
import datetime as dt
from decimal import Decimal

from modaflow import jobs
from modaflow.operators import multiset_equal
from modaflow.plans.orders import fact_order_items
from modaflow.sources.scans import DOCUMENT_SCHEMA
from modaflow.sources.sinks import replace_table
from modaflow.streaming import read_stream
from modaflow.streaming.daily_sales import latest_daily_sales, run_daily_sales
from tests.shop_fixture import DOCS, write_shop_tables


def test_merge_equals_a_rebuild_and_repeats_without_effect(spark, scratch_dir):
    tables = write_shop_tables(spark, scratch_dir)
    early = spark.createDataFrame([DOCS[n] for n in (1, 2, 3, 4)], DOCUMENT_SCHEMA)
    replace_table(fact_order_items(early), "fact_of_merge_test")
    report = {(r.ano, r.mes): tuple(r)[2:] for r in jobs.merge_late_orders(spark, tables, "fact_of_merge_test").collect()}
    # Order 5 came late: one line, 10.00. Order 1 has two lines and two payments, order 2 one line.
    assert report == {(2024, 1): (2, 2, Decimal(450), Decimal(450)), (2024, 2): (1, 2, Decimal(30), Decimal(40))}
    whole = jobs.build_order_items_fact(spark, tables)
    assert multiset_equal(spark.table("fact_of_merge_test"), whole)
    again = jobs.merge_late_orders(spark, tables, "fact_of_merge_test").collect()
    assert {(r.ano, r.mes): (r.pedidos_antes, r.pedidos_depois) for r in again} == {(2024, 1): (2, 2), (2024, 2): (2, 2)}
    assert multiset_equal(spark.table("fact_of_merge_test"), whole)


def test_daily_sales_count_an_order_once_over_restarts(spark, scratch_dir):
    feed, versions, checkpoint = (f"{scratch_dir}/{name}" for name in ("feed", "versions", "checkpoint"))

    def land(*numbers, **changes):
        spark.createDataFrame([{**DOCS[n], **changes} for n in numbers], DOCUMENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        run_daily_sales(read_stream(spark, feed, DOCUMENT_SCHEMA), versions, checkpoint, "sales_of_test")
        return {r.dia: (r.pedidos, r.receita) for r in spark.table("sales_of_test").collect()}

    first = land(1, 3, 3)
    assert first == {dt.date(2024, 1, 10): (1, Decimal(100)), dt.date(2024, 2, 5): (1, Decimal(70))}
    assert land(1, 3) == first  # copies that land later, after a restart
    later = land(5, data_criacao="soon", valor_subtotal="?")
    assert later == {**first, None: (1, None)}
    run_daily_sales(read_stream(spark, feed, DOCUMENT_SCHEMA), versions, checkpoint, "sales_of_test")
    assert {r.dia: (r.pedidos, r.receita) for r in latest_daily_sales(spark, versions).collect()} == later
