"""Plan guards: no job pairs rows without a key (no cartesian product or nested-loop join), and
column pruning reaches the document scan."""
import inspect
import os
import re

import pytest

from modaflow import jobs

JOBS = sorted(name for name, fn in vars(jobs).items()
              if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
              and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"])


@pytest.mark.parametrize("name", JOBS)
def test_no_keyless_joins(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.top_selling_products(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "endereco_entrega" not in plan and "envios" not in plan and "received_at" not in plan


@pytest.mark.parametrize("name, fields", [
    ("product_id_from_uri", {"produto"}), ("product_units", {"produto", "nome", "preco_venda", "quantidade"}),
    ("lines_with_order", {"produto", "quantidade"}), ("products_bought_together", {"produto"}),
    ("order_amount_check", {"preco_subtotal"})])
def test_scan_reads_only_needed_line_fields(spark, data_dir, monkeypatch, name, fields):
    scanned = []

    def documents(*args, read=jobs.documents, **options):
        scanned.append(read(*args, **options))
        return scanned[-1]
    monkeypatch.setattr(jobs, "documents", documents)
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
        plan = scanned[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    lines = [found for schema in re.findall(r"ReadSchema: (.*)", plan) for found in re.findall(r"itens:array<struct<([^>]*)>", schema)]
    assert lines and all({field.partition(":")[0] for field in line.split(",")} <= fields for line in lines)
