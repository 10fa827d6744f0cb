"""Generic DataFrame steps used by the pipelines.

"First" always means first by an explicit order column, never by whatever row
order a task happens to see, so results do not depend on partitioning. Where a
key can be hot (null CPFs, empty SKUs, the guest customer), the steps are
aggregations with map-side partial combine rather than windows, so a hot key
is reduced before the shuffle instead of landing whole in one task.
"""
from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def select_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Selects and renames columns in the given order: ``{new_name: source column or expression}``."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(new)
                       for new, src in mapping.items()])


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keeps whichever of the listed columns exist, in the listed order."""
    present = set(df.columns)
    return df.select(*[_q(n) for n in names if n in present])


def flatten_struct(df: DataFrame, sep: str = "_", max_level: int | None = None) -> DataFrame:
    """Flattens struct columns into ``parent_child`` columns, ``max_level`` levels of nesting deep
    (all levels when None); arrays are left whole."""
    def walk(schema: StructType, prefix: list[str], level: int):
        for field in schema.fields:
            path = prefix + [field.name]
            if isinstance(field.dataType, StructType) and (max_level is None or level <= max_level):
                yield from walk(field.dataType, path, level + 1)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))
    return df.select(*walk(df.schema, [], 1))


def non_empty_struct(col: str, schema: StructType) -> Column:
    """True when the struct is non-null and at least one of its fields is non-null."""
    fields = [F.col(f"{col}.{f.name}").isNotNull() for f in schema.fields]
    return F.col(col).isNotNull() & F.greatest(*fields) if len(fields) > 1 else fields[0]


def explode_children(df: DataFrame, array_col: str, keep: Sequence[str | Column],
                     pos_name: str = "posicao", alias: str = "item") -> DataFrame:
    """One row per array element with its 0-based position; a null or empty array gives no rows."""
    return df.select(*keep, F.posexplode(array_col).alias(pos_name, alias))


def first_by_order(df: DataFrame, keys: Sequence[str], order: Column | str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keeps the whole first row per key by ``order`` (null keys form one group).

    Implemented as ``min_by`` of a struct: a partial aggregate, so a hot key is
    reduced on the map side before the shuffle.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    picked = F.min_by(F.struct(*[_q(c) for c in columns]), order_col).alias("_first")
    return df.groupBy(*[_q(k) for k in keys]).agg(picked).select(*keys, "_first.*")


def first_non_null_by_group(df: DataFrame, keys: Sequence[str], order: Column | str,
                            columns: Sequence[str]) -> DataFrame:
    """Per key, the first non-null value of each column separately, by ``order``."""
    order_col = F.col(order) if isinstance(order, str) else order
    aggs = [F.min_by(_q(c), F.when(_q(c).isNotNull(), order_col)).alias(c) for c in columns]
    return df.groupBy(*[_q(k) for k in keys]).agg(*aggs)


def left_join_null_safe(left: DataFrame, right: DataFrame, key: str,
                        null_keys_match: bool = True) -> DataFrame:
    """Left join on one key column; with ``null_keys_match`` a null key matches a null key."""
    rk = f"_rk_{key}"
    r = right.withColumnRenamed(key, rk)
    cond = left[key].eqNullSafe(r[rk]) if null_keys_match else (left[key] == r[rk])
    return left.join(r, cond, "left").drop(rk)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of one key column."""
    return df.where(F.col(key).isNotNull()).select(key).distinct()


def missing_keys(expected: DataFrame, present: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys of ``expected`` that ``present`` lacks (anti join)."""
    return distinct_keys(expected, key).join(present.select(key), key, "left_anti")


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenates batches by column name, keeping duplicates; missing columns become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def count_rows(named: Iterable[tuple[str, DataFrame]], name_col: str = "tabela",
               count_col: str = "linhas") -> DataFrame:
    """Row counts of several tables as ``(name, rows)``; an empty table gives 0."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(n).alias(name_col), count_col)
             for n, df in named]
    return union_batches(*parts)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same rows with the same multiplicities and the same schema.

    One shuffle: rows of ``a`` count +1 and rows of ``b`` count -1 per distinct
    row, and any non-zero balance is a difference.
    """
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    cols = [_q(c) for c in a.columns]
    signed = a.select(*cols, F.lit(1).alias("_sign")).unionByName(b.select(*cols, F.lit(-1).alias("_sign")))
    diff = signed.groupBy(*cols).agg(F.sum("_sign").alias("_balance")).where(F.col("_balance") != 0)
    return diff.isEmpty()
