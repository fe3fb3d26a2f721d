"""Table snapshots taken before a change feed is followed.

A snapshot is read in parallel key ranges and tagged as reads (``op = "r"``)
placed before every change, so it can be unioned with the feed and folded
by binlog position like any other change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot_jdbc(spark: SparkSession, url: str, table: str, key: str,
                       lower: int, upper: int, partitions: int,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table with `partitions` parallel range queries on the
    numeric `key`. Credentials come from `properties`; none are built in."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def snapshot_as_reads(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as read changes positioned before every binlog event:
    op ``r``, an empty file name and negative positions."""
    return snapshot.select(
        F.lit("r").alias("op"),
        F.lit("").alias("file"),
        F.lit(-1).cast("bigint").alias("pos"),
        F.lit(-1).alias("row"),
        F.struct(*[F.col(c) for c in snapshot.columns]).alias("after_row"),
    )
