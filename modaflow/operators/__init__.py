"""Reusable DataFrame steps and the forecast model."""
from modaflow.operators.shaping import (
    count_rows,
    distinct_keys,
    explode_children,
    first_by_order,
    first_non_null_by_group,
    flatten_struct,
    left_join_null_safe,
    missing_keys,
    multiset_equal,
    non_empty_struct,
    select_existing,
    select_rename,
    union_batches,
)

__all__ = [
    "count_rows", "distinct_keys", "explode_children", "first_by_order",
    "first_non_null_by_group", "flatten_struct", "left_join_null_safe", "missing_keys",
    "multiset_equal", "non_empty_struct", "select_existing", "select_rename", "union_batches",
]
