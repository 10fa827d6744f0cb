"""modaflow: retail analytics for an online fashion shop, as PySpark jobs.

The package turns landed shop exports (order documents, list pages, customer,
product and price records) and two market feeds into warehouse tables, reports
and forecasts. Every job is a DataFrame plan; Catalyst picks the physical
strategy. Subpackages:

- ``sources``: declared-schema scans, landing, staging and warehouse sinks.
- ``functions``: column expressions (parsers, SKU rules, URI ids, headers).
- ``operators``: reusable DataFrame steps (explode, first-by-order, fills,
  set operations) and the forecast model.
- ``plans``: the business pipelines built from those pieces.
- ``streaming``: the insert audit log and running per-order counts.
- ``jobs``: one function per named job, taking ``(spark, tables_dir)``.
"""
