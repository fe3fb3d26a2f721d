"""Ordering operators that stay distributed.

A window with ``orderBy`` and no ``partitionBy`` (or a partition that one hot
key dominates) runs in a single task. These helpers avoid that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    tie_key: str, rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """The first `k` rows of each group by `order`, numbered 1..k in `rank_col`.

    Two rounds: rows are first ranked within (group, hash bucket of
    `tie_key`) and cut to k, so no task holds a whole group; the survivors
    (at most k per bucket) are ranked again per group. `order` must end with a
    unique tie-breaker for the ranks to be deterministic.
    """
    bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    first = (
        df.withColumn("_bucket", bucket)
          .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
          .filter(F.col("_r") <= k)
          .drop("_r", "_bucket")
    )
    return (
        first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
             .filter(F.col(rank_col) <= k)
    )


def global_sequence(spark: SparkSession, df: DataFrame, order: list[Column], col: str = "seq",
                    start: int = 1, partitions: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in `order` without moving them into one task.

    Rows are range-partitioned and sorted, each partition is counted (one
    small row per partition reaches the driver), and every row gets its
    partition's offset plus its index inside the partition. The sorted rows
    are checkpointed first, so both passes see the same order even where
    rows tie.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").count().collect()
    offsets, running = [], start
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], running))
        running += r["count"]
    offset_df = spark.createDataFrame(offsets, "_pid int, _off long")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # one row per partition: small by construction, so it is broadcast
    joined = ordered.join(F.broadcast(offset_df), "_pid")
    return joined.withColumn(col, (F.col("_off") + local).cast("bigint")).drop("_pid", "_mono", "_off")


def neighbors_by_key(spark: SparkSession, df: DataFrame, key: str, order: list[str],
                     carry: list[str], counted: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Per row, the previous and next row of the same `key` in `order`.

    Adds ``prev_<c>`` and ``next_<c>`` for every column in `carry`, and
    ``number``: the running count, within the key, of rows where the boolean
    column `counted` is true (of all rows when `counted` is None), up to and
    including this row. Rows with a null key are dropped.

    Unlike a window partitioned by `key`, no key has to fit in one task. Rows
    are range-partitioned on (key, order), so a key that holds a third of the
    data spans several partitions; the window runs per (partition, key), and
    only the first and last key of each partition can continue elsewhere.
    Their edge rows (at most two groups per partition) go through the driver
    to patch offsets and neighbours across partition boundaries.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(key)] + [F.col(c) for c in order]
    flag = F.col(counted).cast("int") if counted else F.lit(1)
    base = df.filter(F.col(key).isNotNull()).withColumn("_ind", F.coalesce(flag, F.lit(0)))
    ranged = base.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)

    w = Window.partitionBy("_pid", key).orderBy(*[F.col(c) for c in order])
    whole = Window.partitionBy("_pid", key)
    local = ranged.withColumn("_num", F.sum("_ind").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    local = local.withColumn("_rn", F.row_number().over(w)).withColumn("_cnt", F.count(F.lit(1)).over(whole))
    for c in carry:
        local = local.withColumn(f"_p_{c}", F.lag(c).over(w)).withColumn(f"_n_{c}", F.lead(c).over(w))

    edges = ranged.groupBy("_pid").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    edge_rows = F.struct(*[F.col(c) for c in carry]) if carry else F.struct(F.lit(0).alias("_"))
    ord_struct = F.struct(*[F.col(c) for c in order])
    groups = (
        ranged.join(F.broadcast(edges), "_pid")
        .filter((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
        .groupBy("_pid", key)
        .agg(F.sum("_ind").alias("_sum"),
             F.min_by(edge_rows, ord_struct).alias("_head"),
             F.max_by(edge_rows, ord_struct).alias("_tail"))
        .collect()
    )
    by_key: dict = {}
    for g in groups:
        by_key.setdefault(g[key], []).append(g)
    fixes = []
    for k, gs in by_key.items():
        gs.sort(key=lambda g: g["_pid"])
        running = 0
        for i, g in enumerate(gs):
            prev = gs[i - 1]["_tail"] if i > 0 else None
            nxt = gs[i + 1]["_head"] if i + 1 < len(gs) else None
            fixes.append((g["_pid"], k, running, prev, nxt))
            running += g["_sum"]
    row_t = ranged.select(edge_rows.alias("r")).schema["r"].dataType
    key_t = ranged.schema[key].dataType
    fix_schema = T.StructType([
        T.StructField("_pid", T.IntegerType()), T.StructField(key, key_t),
        T.StructField("_off", T.LongType()), T.StructField("_prev", row_t),
        T.StructField("_next", row_t),
    ])
    fix_df = F.broadcast(spark.createDataFrame(fixes, fix_schema))
    out = local.join(fix_df, ["_pid", key], "left")
    cols = [F.col(c) for c in df.columns]
    for c in carry:
        cols.append(F.when(F.col("_rn") == 1, F.col("_prev")[c]).otherwise(F.col(f"_p_{c}")).alias(f"prev_{c}"))
        cols.append(F.when(F.col("_rn") == F.col("_cnt"), F.col("_next")[c])
                    .otherwise(F.col(f"_n_{c}")).alias(f"next_{c}"))
    cols.append((F.col("_num") + F.coalesce(F.col("_off"), F.lit(0))).cast("bigint").alias("number"))
    return out.select(*cols)
