"""Session settings sized to the input, for runs from a few megabytes to many terabytes.

Adaptive execution re-plans every shuffle at run time: it coalesces small
partitions, splits skewed ones and turns sort-merge joins into broadcasts when
a side turns out small. What it cannot change is the starting partition
count of a shuffle, or how much of a file one scan task reads; these two
are sized here from the bytes the jobs will read, so a partition stays near
``target_partition_bytes`` whether the input is 100 MB or 100 TB.
"""
from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths`` (any Hadoop-compatible file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return int(total)


def scale_settings(total_input_bytes: int, target_partition_bytes: int = 256 * MB,
                   min_partitions: int = 16) -> dict[str, str]:
    """SQL settings for a run that reads ``total_input_bytes``.

    Shuffle partitions start at one per target size of input (decoded rows of
    nested documents are larger than their compressed files, and AQE merges
    partitions that come out small); scan splits are one target size each.
    """
    partitions = max(min_partitions, -(-total_input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, *paths: str, target_partition_bytes: int = 256 * MB,
                         min_partitions: int | None = None) -> dict[str, str]:
    """Applies :func:`scale_settings` for the inputs under ``paths`` to the running session.

    Shuffles never start with fewer partitions than the cluster has task slots
    (``defaultParallelism``) unless ``min_partitions`` says otherwise.
    """
    floor = min_partitions or spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes(spark, *paths), target_partition_bytes, min_partitions=floor)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
