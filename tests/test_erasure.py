"""Erased customers leave the stored tables, and sales stay as they were. All people are made up for the test."""
from pyspark.sql import functions as F

from modaflow.operators import multiset_equal
from modaflow.plans.erasure import _marked, erase_stored_customers
from modaflow.plans.orders import fact_order_items
from modaflow.sources.scans import DOCUMENT_SCHEMA
from modaflow.sources.sinks import replace_table
from tests.shop_fixture import DOCS, P, address, doc, line

TABLES = {"documents": "erasure_documents", "customers": "erasure_customers", "fact": "erasure_fact"}


def test_erases_people_and_keeps_sales(spark, scratch_dir):
    by_uri = doc(7, "2024-03-01T10:00:00", "20.00", [line(P + "11", 2)], [], None, customer=1)
    by_uri["cliente"] = {"id": None, "resource_uri": "/api/v1/cliente/1/"}
    docs = [doc(6, "2024-03-01T10:00:00", "20.00", [line(P + "11", 1), line(P + "11", 1)], [], address("X", "Natal"), customer=1), by_uri,
            doc(8, "2024-03-02T10:00:00", "20.00", [line(P + "11", 1)], [], address("A", "Natal"), customer=2),
            doc(9, "2024-03-02T10:00:00", "20.00", [line(P + "11", 1)], [], address(None, "Natal"), customer=None), DOCS[5]]
    stored = spark.createDataFrame(docs, DOCUMENT_SCHEMA)
    replace_table(stored, TABLES["documents"])
    replace_table(fact_order_items(stored), TABLES["fact"])
    people = [(1, "A"), (1, None), (2, "B"), (3, None)]
    replace_table(spark.createDataFrame(people, "id_cliente long, cpf string"), TABLES["customers"])
    before = fact_order_items(stored).drop("id_cliente")

    requests = spark.createDataFrame([(1,), (1,), (None,), (99,)], "id_cliente long")
    report = {r.tabela: (r.linhas, r.alteradas) for r in erase_stored_customers(spark, requests, f"{scratch_dir}/work", **TABLES).collect()}
    assert report == {"erasure_documents": (5, 3), "erasure_fact": (6, 3), "erasure_customers": (2, 2)}
    left = {r.numero: (r.cliente and r.cliente.resource_uri, r.endereco_entrega and r.endereco_entrega.cidade)
            for r in spark.table(TABLES["documents"]).collect()}
    assert left == {6: (None, None), 7: (None, None), 8: ("/api/v1/cliente/2", None), 9: ("/api/v1/cliente/None", "Natal"),
                    5: ("/api/v1/cliente/100", "Olinda")}
    assert multiset_equal(spark.table(TABLES["fact"]).drop("id_cliente"), before)
    assert sorted(tuple(r) for r in spark.table(TABLES["customers"]).collect()) == [(2, "B"), (3, None)]

    again = erase_stored_customers(spark, requests, f"{scratch_dir}/work", **TABLES).collect()
    assert {r.tabela: (r.linhas, r.alteradas) for r in again} == {
        "erasure_documents": (5, 0), "erasure_fact": (6, 0), "erasure_customers": (2, 0)}


def test_stored_rows_stay_in_place_while_they_are_marked(spark):
    rows, wanted = (spark.range(n).withColumnRenamed("id", "id_cliente") for n in (1000, 10))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = _marked(rows, F.col("id_cliente"), wanted, "changed")
        plan = marked._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert marked.where("changed").count() == 10 and marked.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
