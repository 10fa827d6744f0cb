"""Landing, staging and warehouse writes.

Every write replaces or appends whole tables through Spark's writers, so a
rerun after a failure leaves the same result (full replace) or a predictable
one (append). Locations default to the session's warehouse folder, which on a
cluster is shared storage; nothing here writes to a machine-local folder.
"""
from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where managed and external tables of this package live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints: the session's ``spark.checkpoint.dir``, else inside the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage with a reliable checkpoint.

    The checkpoint goes to the session's checkpoint folder, or, when none is
    set, to :func:`checkpoint_root`. Meant for small results that several later
    steps read (a monthly series), so their whole upstream plan runs only once.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once under the session's checkpoint folder and reads it back.

    Later steps start from the files, so a lost executor costs no upstream work,
    and the planner knows the table's size.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def source_tag(*parts: str) -> str:
    """Short stable tag of an input location, so outputs of different inputs never mix."""
    return hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12]


def _location(spark: SparkSession, name: str) -> tuple[str, str]:
    namespace, _, table = name.rpartition(".")
    namespace = namespace or "default"
    return namespace, f"{warehouse_root(spark)}/{namespace}.db/{table}"


def replace_table(df: DataFrame, name: str, spark: SparkSession | None = None,
                  jdbc: dict | None = None) -> DataFrame:
    """Full refresh: replaces the table's schema and rows, creating its namespace if absent.

    With ``jdbc`` (``{"url": ..., "properties": {...}}``) the table is replaced in
    that database instead of the catalog. Returns the table as read back.
    """
    spark = spark or df.sparkSession
    if jdbc is not None:
        df.write.mode("overwrite").jdbc(jdbc["url"], name, properties=jdbc.get("properties", {}))
        return scan_table(spark, name, jdbc)
    namespace, location = _location(spark, name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`{name.rpartition('.')[2]}`"
    (df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(qualified))
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def append_table(df: DataFrame, name: str, spark: SparkSession | None = None, jdbc: dict | None = None) -> None:
    """Appends rows, creating the table on first use (in the catalog, or in a JDBC database).

    Columns are matched by name. A table whose files outlived its catalog entry, as after a restart
    with an in-memory catalog, is registered again first, so earlier rows stay.
    """
    spark = spark or df.sparkSession
    if jdbc is not None:
        df.write.mode("append").jdbc(jdbc["url"], name, properties=jdbc.get("properties", {}))
        return
    namespace, location = _location(spark, name)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`{name.rpartition('.')[2]}`"
    if not spark.catalog.tableExists(qualified) and path_exists(spark, f"{location}/_SUCCESS"):
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{location}'")
    if spark.catalog.tableExists(qualified):
        df.select(spark.table(qualified).columns).write.mode("append").insertInto(qualified)
    else:
        df.write.mode("append").format("parquet").option("path", location).saveAsTable(qualified)
        spark.catalog.refreshTable(qualified)


# Timestamps keep all six fractional digits in landed JSON (the writer's default keeps three).
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def scan_table(spark: SparkSession, table_or_query: str, jdbc: dict | None = None,
               partition: dict | None = None) -> DataFrame:
    """Reads a warehouse table, or the result of a SQL query, from the catalog or a JDBC database.

    For JDBC, ``partition`` (``column``, ``lowerBound``, ``upperBound``,
    ``numPartitions``) splits the read over tasks instead of one connection.
    A query text (anything with a space) runs as a subquery.
    """
    if jdbc is None:
        return spark.sql(table_or_query) if " " in table_or_query.strip() else spark.table(table_or_query)
    source = f"({table_or_query}) AS q" if " " in table_or_query.strip() else table_or_query
    props = dict(jdbc.get("properties", {}))
    if partition:
        return spark.read.jdbc(jdbc["url"], source, column=partition["column"],
                               lowerBound=partition["lowerBound"], upperBound=partition["upperBound"],
                               numPartitions=partition["numPartitions"], properties=props)
    return spark.read.jdbc(jdbc["url"], source, properties=props)


def land_json_blocks(df: DataFrame, path: str, block_size: int = 500) -> None:
    """Lands rows as JSON-lines files of at most ``block_size`` records; a rerun replaces the folder."""
    df.write.mode("overwrite").options(**JSON_OPTIONS).option("maxRecordsPerFile", block_size).json(path)


def read_json_blocks(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads landed JSON blocks back with a declared schema."""
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(path)


def stage_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Writes each named table to its own parquet folder under ``path`` and reads them back typed."""
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path}/{name}")
        out[name] = spark.read.parquet(f"{path}/{name}")
    return out
