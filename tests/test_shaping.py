"""Generic shaping steps on small made-up rows, odd rows included."""
from modaflow.operators import (
    count_rows, distinct_keys, explode_children, first_by_order, first_non_null_by_group, flatten_struct,
    left_join_null_safe, missing_keys, select_existing, select_rename, union_batches,
)
from pyspark.sql import functions as F


def test_flatten_struct_levels(spark):
    df = spark.createDataFrame([(1, (2, (3, "x")), [1, 2])],
                               "a int, b struct<c:int, d:struct<e:int, f:string>>, g array<int>")
    assert flatten_struct(df).columns == ["a", "b_c", "b_d_e", "b_d_f", "g"]
    assert flatten_struct(df, max_level=1).columns == ["a", "b_c", "b_d", "g"]


def test_select_existing_and_rename(spark):
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert select_existing(df, ["b", "missing", "a"]).columns == ["b", "a"]
    assert select_rename(df, {"novo": "b", "dobro": F.col("a") * 2}).first() == ("x", 2)


def test_explode_children_skips_empty_and_null(spark):
    df = spark.createDataFrame([(1, [10, 20]), (2, []), (3, None)], "k int, v array<int>")
    got = sorted(tuple(r) for r in explode_children(df, "v", ["k"]).collect())
    assert got == [(1, 0, 10), (1, 1, 20)]


def test_first_by_order_and_first_non_null(spark):
    df = spark.createDataFrame([("a", 2, None), ("a", 1, None), ("a", 3, "z"), (None, 5, "n"), (None, 4, None)],
                               "k string, o int, v string")
    firsts = {r["k"]: r["o"] for r in first_by_order(df, ["k"], "o").collect()}
    assert firsts == {"a": 1, None: 4}
    filled = {r["k"]: r["v"] for r in first_non_null_by_group(df, ["k"], "o", ["v"]).collect()}
    assert filled == {"a": "z", None: "n"}


def test_null_safe_join_and_set_steps(spark):
    left = spark.createDataFrame([(1, "A"), (2, None), (3, "C")], "id int, cpf string")
    right = spark.createDataFrame([("A", "x"), (None, "y")], "cpf string, cidade string")
    got = {r["id"]: r["cidade"] for r in left_join_null_safe(left, right, "cpf").collect()}
    assert got == {1: "x", 2: "y", 3: None}
    strict = {r["id"]: r["cidade"] for r in left_join_null_safe(left, right, "cpf", null_keys_match=False).collect()}
    assert strict == {1: "x", 2: None, 3: None}
    keys = spark.createDataFrame([(1,), (1,), (None,), (2,), (3,)], "n bigint")
    have = spark.createDataFrame([(2,)], "n bigint")
    assert sorted(r[0] for r in distinct_keys(keys, "n").collect()) == [1, 2, 3]
    assert sorted(r[0] for r in missing_keys(keys, have, "n").collect()) == [1, 3]
    a = spark.createDataFrame([(1, "x")], "n bigint, s string")
    u = union_batches(a, keys, a)
    assert u.count() == 7 and u.where("s IS NULL").count() == 5
    counts = {r["tabela"]: r["linhas"] for r in count_rows([("a", a), ("vazia", a.where("false"))]).collect()}
    assert counts == {"a": 1, "vazia": 0}
