"""Hot keys stay exact: one order landed thousands of times, and a third of the customers without CPF."""
from modaflow import jobs
from modaflow.sources.scans import DOCUMENT_SCHEMA, PAGE_SCHEMA, RETRY_SCHEMA
from tests.shop_fixture import CUSTOMER_DDL, DOCS, address, doc, line, pay, summary

P = "/api/v1/produto/"


def test_hot_order_and_null_cpf(spark, scratch_dir):
    # Made-up data: order 1 landed 3000 times, orders 2..301 once; every third customer has no CPF.
    docs = [DOCS[1]] * 3000 + [doc(n, "2024-03-01T00:00:00", "10.00", [line(P + "11", 1)], [pay("Pix")],
                                   address(None if n % 3 == 0 else f"{n:011d}", f"Cidade {n}"), customer=n)
                               for n in range(2, 302)]
    spark.createDataFrame(docs, DOCUMENT_SCHEMA).repartition(8).write.parquet(f"{scratch_dir}/order_details.parquet")
    pages = [{"pagina": 1, "fetched_at": None, "meta": None, "objects": [summary(n) for n in range(1, 302)],
              "results": None}]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{scratch_dir}/order_pages.parquet")
    spark.createDataFrame([], RETRY_SCHEMA).write.parquet(f"{scratch_dir}/order_retries.parquet")
    customers = [(n, f"Cliente {n}", None if n % 3 == 0 else f"{n:011d}", None, None, None, "2020-01-01T00:00:00",
                  f"/api/v1/cliente/{n}", 1, n) for n in range(2, 302)]
    spark.createDataFrame(customers, CUSTOMER_DDL).write.parquet(f"{scratch_dir}/shop_customers.parquet")

    fact = jobs.build_order_items_fact(spark, scratch_dir)
    assert fact.where("id_pedido = 1").count() == 4  # two lines x two payments, landed copies collapsed
    assert fact.count() == 4 + 300
    dims = {r["id_cliente"]: r["cidade_cliente"] for r in jobs.customers_strict_null_cpf(spark, scratch_dir).collect()}
    assert len(dims) == 300
    assert all(dims[n] is None for n in range(3, 302, 3))
    assert dims[2] == "Cidade 2"
    loose = {r["id_cliente"]: r["cidade_cliente"] for r in jobs.build_customer_dimension(spark, scratch_dir).collect()}
    # Customers without CPF take the address of the lowest order without CPF (order 3).
    assert all(loose[n] == "Cidade 3" for n in range(3, 302, 3))
    dup = {r["numero"]: r["copias"] for r in jobs.landing_duplicates(spark, scratch_dir).collect()}
    assert dup == {1: 3000}
