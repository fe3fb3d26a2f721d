"""A table kept current by a stream, as Parquet files in buckets of keys.

Each batch adds its last row of every key, delete markers included, to the
buckets of these keys. Where a bucket's additions outgrow its base, only that
bucket is merged into a new base. Which files make up the table is written in a
list after each batch, so readers never see half a batch, and a batch that is
in a list is not applied again. The binlog position decides between rows of a
key, so a change that arrives late cannot win.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import _fs, get_text, list_children, put_text

#: Additions after which a bucket is merged, however small they are.
MOST_PARTS = 16

Files = dict[str, list[list]]  # bucket: [folder, bytes], base first


class StateStore:
    """Current-state table of one captured table. `key` is a column of its rows
    and `buckets` the number of parts it is kept in, the same for all runs."""

    def __init__(self, spark: SparkSession, path: str, key: str, buckets: int = 16):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self.made: set[str] = set()  # bucket folders written by this run

    def files(self, before: int | None = None) -> Files:
        """The files of the table after its newest batch, or the newest before `before`."""
        listed = [int(n) for n in list_children(self.spark, f"{self.path}/lists") if n.lstrip("-").isdigit()]
        listed = [n for n in listed if before is None or n < before]
        return json.loads(get_text(self.spark, f"{self.path}/lists/{max(listed)}")) if listed else {}

    def rows(self, files: Files) -> DataFrame | None:
        """The last row of each key (markers included) in `files`."""
        folders = [f"{self.path}/{folder}/bucket={b}" for b, parts in files.items() for folder, _ in parts]
        if not folders:
            return None
        found = self.spark.read.option("basePath", self.path).parquet(*folders)
        return self.latest(found.select("key_value", "row_kind", "image", "order"))

    @staticmethod
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key_value").agg(F.max_by(F.struct("row_kind", "image", "order"), "order").alias("_l")).select("key_value", "_l.*")

    def write(self, rows: DataFrame, folder: str) -> Files:
        """Write rows into their buckets under `folder`, which a repeated write replaces."""
        bucket = F.pmod(F.xxhash64("key_value"), F.lit(self.buckets))
        rows.withColumn("bucket", bucket).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/{folder}")
        out = {}
        for name in list_children(self.spark, f"{self.path}/{folder}"):
            if name.startswith("bucket="):
                fs, p = _fs(self.spark, f"{self.path}/{folder}/{name}")
                out[name[7:]] = [[folder, fs.getContentSummary(p).getLength()]]
                self.made.add(f"{folder}/{name}")
        return out

    def read(self) -> DataFrame | None:
        """Present rows: key_value and the typed image; None before the first batch."""
        r = self.rows(self.files())
        return None if r is None else r.filter(F.col("row_kind").isin("+I", "+U")).select("key_value", "image")

    def seed(self, rows: DataFrame) -> None:
        """Start the table from a snapshot (typed columns, one row per key),
        placed before every change. Call before the stream's first batch."""
        seeded = rows.select(
            F.col(self.key).alias("key_value"), F.lit("+I").alias("row_kind"), F.struct(*rows.columns).alias("image"),
            F.struct(F.lit("").alias("file"), F.lit(-1).cast("bigint").alias("pos_in_log"), F.lit(-1).alias("row"), F.lit(0).alias("pos")).alias("order"))
        put_text(self.spark, f"{self.path}/lists/-1", json.dumps(self.write(seeded.filter("key_value is not null"), "part=snapshot")))

    def upsert(self, log: DataFrame, batch_id: int) -> None:
        """Apply one batch's changelog, unless it was applied before."""
        if get_text(self.spark, f"{self.path}/lists/{batch_id}") is not None:
            return
        k = F.col("image")[self.key]
        rows = log.filter(k.isNotNull()).select(k.alias("key_value"), "row_kind", "image", F.struct("file", "pos_in_log", "row", "pos").alias("order"))
        before = self.files(batch_id)
        files, due = dict(before), {}
        for bucket, added in self.write(self.latest(rows), f"part=batch-{batch_id}").items():
            parts = files[bucket] = before.get(bucket, []) + added
            if len(parts) > MOST_PARTS or len(parts) > 1 and sum(size for _, size in parts[1:]) > parts[0][1]:
                due[bucket] = parts
        if due:
            files |= self.write(self.rows(due), f"part=merged-{batch_id}")
        put_text(self.spark, f"{self.path}/lists/{batch_id}", json.dumps(files))
        self.remove_replaced(before, files)

    def remove_replaced(self, *in_use: Files) -> None:
        """Remove what this run wrote and neither this nor the previous list
        names. Folders of earlier runs stay."""
        named = {f"{folder}/bucket={b}" for files in in_use for b, parts in files.items() for folder, _ in parts}
        for gone in self.made - named:
            fs, p = _fs(self.spark, f"{self.path}/{gone}")
            fs.delete(p, True)
        self.made &= named
