"""The insert audit log and per-order counts: exact results, and restarts that neither repeat nor skip."""
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from modaflow.streaming import INSERT_SCHEMA, read_insert_stream, run_insert_audit_log, run_inserts_per_order
from modaflow.streaming.inserts import read_latest_per_order


def _batch(spark, folder, name, rows):
    """Lands one made-up insert batch as a single parquet file in the feed folder."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    table = pa.table({f.name: pa.array(col, type=pa.timestamp("us") if f.name == "inserted_at" else pa.int64())
                      for f, col in zip(INSERT_SCHEMA.fields, columns)})
    pq.write_table(table, f"{folder}/{name}.parquet")


def _rows(lote, start, orders, customer=7):
    t = dt.datetime(2024, 1, lote, 12, 0, 0)
    return [(lote, i, o, customer if o % 2 else None, 10, t + dt.timedelta(seconds=i))
            for i, o in enumerate(orders, start)]


def test_audit_log_restart(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    log, ck = f"{scratch_dir}/log", f"{scratch_dir}/ck"
    _batch(spark, feed, "b1", _rows(1, 0, [1, 1, 2]))
    run_insert_audit_log(read_insert_stream(spark, feed, "*"), log, ck)
    first = spark.read.parquet(log)
    assert first.count() == 3
    # The same batch inserted again later is logged again; nothing before it repeats.
    _batch(spark, feed, "b2", _rows(1, 0, [1, 1, 2]) + _rows(2, 0, [3]))
    run_insert_audit_log(read_insert_stream(spark, feed, "*"), log, ck)
    run_insert_audit_log(read_insert_stream(spark, feed, "*"), log, ck)  # restart with no new input
    out = spark.read.parquet(log)
    assert out.count() == 7
    assert out.select("id").distinct().count() == 7
    assert sorted((r["pedido_id"], r["cliente_id"]) for r in out.collect()) == sorted(
        [(1, 7), (1, 7), (2, None)] * 2 + [(3, 7)])
    early = out.where("batch = 0").agg(F.max("id")).first()[0]
    late = out.where("batch > 0").agg(F.min("id")).first()[0]
    assert early < late


def test_inserts_per_order_restart(spark, scratch_dir):
    feed = f"{scratch_dir}/feed"
    out, ck = f"{scratch_dir}/counts", f"{scratch_dir}/ck"
    _batch(spark, feed, "b1", _rows(1, 0, [1, 1, 2]))
    run_inserts_per_order(read_insert_stream(spark, feed, "*"), out, ck)
    _batch(spark, feed, "b2", _rows(1, 0, [1]) + _rows(3, 0, [1, 5]))
    run_inserts_per_order(read_insert_stream(spark, feed, "*"), out, ck)
    run_inserts_per_order(read_insert_stream(spark, feed, "*"), out, ck)
    got = {r["id_pedido"]: (r["linhas"], r["lotes"]) for r in read_latest_per_order(spark, out).collect()}
    assert got == {1: (4, 2), 2: (1, 1), 5: (1, 1)}


def test_audit_job_on_tables(spark, data_dir):
    from modaflow import jobs
    path = os.path.join(data_dir, "sf0.001")
    log = jobs.order_insert_audit_log(spark, path)
    n = spark.read.parquet(os.path.join(path, "order_inserts.parquet")).count()
    assert log.count() == n and log.select("id").distinct().count() == n
    again = jobs.order_insert_audit_log(spark, path)
    assert again.count() == n


def test_audit_job_on_feed_folder(spark, scratch_dir):
    from modaflow import jobs
    feed = f"{scratch_dir}/tables/order_inserts.parquet"
    _batch(spark, feed, "part-0", _rows(1, 0, [1, 2, 3]))
    _batch(spark, feed, "part-1", _rows(2, 0, [4, 5]))
    log = jobs.order_insert_audit_log(spark, f"{scratch_dir}/tables")
    assert log.count() == 5 and log.select("id").distinct().count() == 5
    counts = {r["id_pedido"]: r["linhas"] for r in jobs.streaming_inserts_per_order(spark, f"{scratch_dir}/tables").collect()}
    assert counts == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1}


def test_new_output_never_resumes_an_old_checkpoint(spark, data_dir, scratch_dir, monkeypatch):
    from modaflow import jobs
    path = os.path.join(data_dir, "sf0.001")
    n = spark.read.parquet(os.path.join(path, "order_inserts.parquet")).count()
    assert jobs.order_insert_audit_log(spark, path).count() == n
    # Same input and checkpoint folder, but a new output location: the log must be whole again.
    monkeypatch.setattr(jobs, "warehouse_root", lambda session: scratch_dir)
    assert jobs.order_insert_audit_log(spark, path).count() == n
    assert jobs.streaming_inserts_per_order(spark, path).count() > 0


def test_log_table_keeps_all_feeds_over_restarts(spark, scratch_dir, monkeypatch):
    from modaflow import jobs
    monkeypatch.setattr(jobs, "warehouse_root", lambda session: f"{scratch_dir}/warehouse")
    spark.sql("DROP TABLE IF EXISTS log_pedidos")  # of other tests, elsewhere
    feeds = [f"{scratch_dir}/{name}" for name in ("first", "second", "empty")]
    _batch(spark, f"{feeds[0]}/order_inserts.parquet", "a", _rows(1, 0, [1, 1, 2]))
    _batch(spark, f"{feeds[1]}/order_inserts.parquet", "a", _rows(1, 0, [8, 9]))
    spark.createDataFrame([], INSERT_SCHEMA).write.parquet(f"{feeds[2]}/order_inserts.parquet")
    assert [jobs.order_insert_audit_log(spark, feed).count() for feed in feeds[::-1]] == [0, 2, 3]
    _batch(spark, f"{feeds[0]}/order_inserts.parquet", "b", _rows(2, 0, [3]))
    spark.sql("DROP TABLE log_pedidos")  # a restart with an empty catalog; the files stay
    assert jobs.order_insert_audit_log(spark, feeds[0]).count() == 4
    log = spark.table("log_pedidos")
    assert sorted(r.pedido_id for r in log.collect()) == [1, 1, 2, 3, 8, 9]
    assert log.select("id").distinct().count() == 6
    spark.sql("DROP TABLE log_pedidos")
