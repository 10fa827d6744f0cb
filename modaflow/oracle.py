"""Reference SQL for the jobs whose result SQL can state exactly, used to test the jobs against DuckDB.

The constants live beside the plans they check (``plans/*_sql.py``); a
constant ``NAME_SQL`` is the reference for the job ``name``. Each is DuckDB SQL
over the input tables registered as views under their table names.
"""
from __future__ import annotations

from modaflow.plans import customer_sql, market_sql, products_sql, sales_sql, shop_sql


def all_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (shop_sql, products_sql, sales_sql, market_sql, customer_sql):
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[:-4].lower()] = value
    return out
