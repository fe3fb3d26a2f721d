"""Writers for the job outputs.

Every batch has folders of its own (``batch=<id>``) and overwrites only these:
a replayed batch leaves the same files behind, and earlier batches stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import is_complete, list_children


def write_topic(df: DataFrame, sink: str, batch: str, value_col: str = "value",
                position_col: str | None = "msg_id", kafka_bootstrap: str | None = None) -> None:
    """Publish text messages, one per row with a non-null value, without a key.

    With ``kafka_bootstrap`` the sink is a Kafka topic; otherwise it is a
    Parquet folder with the message text and its source position.
    """
    rows = df.filter(F.col(value_col).isNotNull())
    if kafka_bootstrap:
        (rows.select(F.col(value_col).alias("value"))
             .write.format("kafka")
             .option("kafka.bootstrap.servers", kafka_bootstrap)
             .option("topic", sink)
             .save())
        return
    cols = [F.col(value_col).alias("value")]
    if position_col:
        cols.insert(0, F.col(position_col).alias("msg_id"))
    rows.select(*cols).write.mode("overwrite").parquet(f"{sink}/batch={batch}")


def tap(df: DataFrame, path: str, label: str = "", value_col: str = "value",
        mode: str = "overwrite") -> None:
    """Copy text messages to a text folder, each line prefixed with `label`.
    Null values give no line, and line breaks inside a value are written as
    \\n and \\r, so that every message is one line."""
    line = F.replace(F.replace(F.concat(F.lit(label), F.col(value_col)), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    (df.filter(F.col(value_col).isNotNull())
       .select(line.alias("value"))
       .write.mode(mode).text(path))


def archive_daily(payloads: DataFrame, path: str, batch: str) -> None:
    """Store payloads unchanged, one folder per day of receipt (``dt=``) and batch.

    Parquet keeps payloads that contain newlines intact. With dynamic partition
    overwrite only this batch's part of the days is replaced. Range
    partitioning on (dt, received_at) gives each task a slice of one or two
    days, so files come out few and time-ordered, and a day that holds a
    third of all payloads still spreads over many tasks.
    """
    (payloads.select("dt", F.lit(batch).alias("batch"), "received_at", "payload")
             .repartitionByRange("dt", "received_at")
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("dt", "batch")
             .parquet(path))


def read_archive(spark: SparkSession, path: str, first_dt: str | None = None,
                 last_dt: str | None = None) -> DataFrame:
    """Archived payloads; a dt range is pruned to the matching folders.
    ``dt`` is returned as its yyyy-MM-dd text, as written."""
    df = spark.read.parquet(path).drop("batch").withColumn("dt", F.col("dt").cast("string"))
    if first_dt:
        df = df.filter(F.col("dt") >= first_dt)
    if last_dt:
        df = df.filter(F.col("dt") <= last_dt)
    return df


class VersionedTable:
    """A table kept as numbered versions ``v=<n>`` under one folder.

    A new version is written beside the previous one, so a job can read the
    current contents while writing the next; readers take the highest version
    whose write was finished.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.path):
            if name.startswith("v=") and is_complete(self.spark, f"{self.path}/{name}"):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def write(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            latest = self.latest()
            version = 1 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return version
