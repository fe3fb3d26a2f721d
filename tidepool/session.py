"""Where jobs keep their intermediate tables, and small file-system helpers.

Everything a job writes for itself goes under the shared folder that the
cluster names in ``spark.checkpoint.dir``; a machine-local folder would vanish
with the executor that wrote it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; where none is named, a folder
    in the warehouse, which executors share as well."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tidepool-runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path`; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table ended; a broken one has no _SUCCESS file."""
    return "_SUCCESS" in list_children(spark, path)


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all. A file that is
    there already stays."""
    fs, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, _fs(spark, path)[1]):
        fs.delete(draft, False)


def get_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None where there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return "\n".join(r[0] for r in spark.read.option("wholetext", True).text(path).collect())


class Scratch:
    """Tables that one run writes for itself in a fresh shared folder.

    `keep` writes a table and returns it as read back, which cuts its lineage:
    a lost executor costs a re-read, not a recomputation.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.dir, self.tables = spark, new_run_dir(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.dir}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        fs, p = _fs(self.spark, self.dir)
        fs.delete(p, True)


@contextmanager
def scratch(spark: SparkSession, name: str) -> Iterator[Scratch]:
    """A `Scratch` whose folder is removed at the end; what leaves the block
    must be written or checkpointed inside it."""
    s = Scratch(spark, name)
    try:
        yield s
    finally:
        s.remove()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table."""
    return spark.read.parquet(table_path(tables_dir, name))
