"""Landing, staging and warehouse writes round-trip and rerun cleanly."""
import glob
import json
import os

from pyspark.sql import functions as F

from modaflow import jobs
from modaflow.operators import multiset_equal
from modaflow.plans.orders import fact_order_items, fact_source
from modaflow.sources import append_table, land_json_blocks, read_json_blocks, replace_table, scan_order_details, stage_tables
from modaflow.sources.scans import DOCUMENT_SCHEMA
from tests.shop_fixture import write_shop_tables


def test_json_blocks_round_trip(spark, data_dir, scratch_dir):
    docs = scan_order_details(spark, os.path.join(data_dir, "sf0.01"))
    target = f"{scratch_dir}/landing"
    for _ in range(2):  # a rerun replaces the folder
        land_json_blocks(docs, target, 500)
    back = read_json_blocks(spark, target, DOCUMENT_SCHEMA)
    assert multiset_equal(docs, back)
    files = glob.glob(f"{target}/part-*")
    assert files
    for path in files:
        with open(path, encoding="utf-8") as fh:
            lines = fh.readlines()
        assert len(lines) <= 500
        json.loads(lines[0])


def test_stage_tables_keep_types(spark, scratch_dir):
    df = spark.createDataFrame([("00123456789", "01001000", 1)], "cpf string, cep string, n bigint")
    back = stage_tables({"t": df}, f"{scratch_dir}/stage")["t"]
    assert back.schema == df.schema
    assert back.first()["cpf"] == "00123456789"


def test_replace_and_append(spark):
    a = spark.range(3).withColumn("v", F.lit("a"))
    b = spark.range(2).withColumn("v", F.lit("b"))
    assert replace_table(a, "dw.sink_probe").count() == 3
    assert replace_table(b, "dw.sink_probe").count() == 2
    append_table(a, "sink_append_probe")
    append_table(a, "sink_append_probe")
    assert spark.table("sink_append_probe").count() == 6


def test_land_order_blocks_job(spark, scratch_dir):
    from modaflow import jobs
    shop = write_shop_tables(spark, scratch_dir)
    got = sorted(r["numero"] for r in jobs.land_order_blocks(spark, shop).collect())
    assert got == [1, 2, 2, 3, 4]


def test_pages_landed_as_json(spark, scratch_dir):
    """Made-up list pages, landed as JSON the way the shop's API returns them."""
    from modaflow.sources import scan_pages
    pages = [
        '{"pagina": 1, "meta": {"limit": 20, "offset": 0, "total_count": 3, "next": "/p2"},'
        ' "objects": [{"numero": 1, "resource_uri": "/api/v1/pedido/1"}, {"numero": 2, "resource_uri": ""}]}',
        '{"pagina": 2, "meta": {"limit": 20, "offset": 20, "total_count": 3, "next": null},'
        ' "objects": [], "results": [{"numero": 3, "resource_uri": "/api/v1/pedido/3", "situacao_codigo": "ok"}]}',
        '{"pagina": 3, "meta": {"limit": 20, "offset": 40, "total_count": 3, "next": null}, "objects": []}',
    ]
    with open(f"{scratch_dir}/pages.json", "w", encoding="utf-8") as fh:
        fh.write("\n".join(pages) + "\n")
    got = sorted((r["pagina"], r["posicao"], r["numero"], r["resource_uri"])
                 for r in scan_pages(spark, f"{scratch_dir}/pages.json").collect())
    assert got == [(1, 0, 1, "/api/v1/pedido/1"), (1, 1, 2, ""), (2, 0, 3, "/api/v1/pedido/3")]


def test_append_keeps_rows_whose_table_left_the_catalog(spark):
    append_table(spark.sql("SELECT 1 AS a, 'x' AS b"), "append_after_restart")
    spark.sql("DROP TABLE append_after_restart")  # the files of an external table stay
    append_table(spark.sql("SELECT 'y' AS b, 2 AS a"), "append_after_restart")
    assert sorted(map(tuple, spark.table("append_after_restart").select("a", "b").collect())) == [(1, "x"), (2, "y")]


def test_order_line_fact_reads_only_its_fields(spark, scratch_dir):
    tables = write_shop_tables(spark, scratch_dir)
    narrow = jobs.documents(spark, tables, fact_source())
    assert narrow.schema["itens"].dataType.elementType.names == ["produto", "nome", "preco_venda", "quantidade"]
    for fan_out in (True, False):
        assert multiset_equal(fact_order_items(narrow, fan_out), fact_order_items(jobs.documents(spark, tables), fan_out))
