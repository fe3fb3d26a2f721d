"""Batch jobs that write several outputs from one pass over their input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.operators.ranking import global_sequence
from tidepool.session import shared_dir
from tidepool.sinks import writers
from tidepool.sources import collector as S


def ingest_collector(spark: SparkSession, hits: DataFrame, base: str, batch: str,
                     label: str = "applog:") -> DataFrame:
    """Extract payloads once, then archive them by day (``base/archive``),
    publish them to the log topic (``base/topic``) and tap them to a labelled
    text folder (``base/tap``). Returns received_at, dt, payload.

    `batch` names this part of the access log: running it again replaces its
    own rows, and those of other batches stay."""
    payloads = S.extract_log_payloads(hits)
    staged = f"{base}/payloads/batch={batch}"
    payloads.write.mode("overwrite").parquet(staged)
    p = spark.read.parquet(staged)
    writers.archive_daily(p, f"{base}/archive", batch)
    writers.write_topic(p.withColumnRenamed("payload", "value"), f"{base}/topic", batch, position_col=None)
    writers.tap(p, f"{base}/tap/batch={batch}", label, value_col="payload")
    return p.select("received_at", "dt", "payload")


def replay_archive(spark: SparkSession, archive: str, out: str, first_dt: str,
                   last_dt: str) -> DataFrame:
    """Backfill: read only the archive folders of [first_dt, last_dt], number
    the payloads by (received_at, payload), run the log split with that
    number as the arrival position and no earlier device state, and overwrite
    those days of the outputs."""
    days = writers.read_archive(spark, archive, first_dt, last_dt)
    order = [F.col("received_at").asc(), F.col("payload").asc()]
    numbered = global_sequence(spark, days, order, "seq")
    messages = numbered.select("seq", F.col("payload").alias("value"), "dt", "received_at")
    shared_dir(spark)
    numbered = messages.checkpoint()  # else every pass numbers the payloads again
    checked = L.validate_logs(L.decode_logs(numbered, seq_col="seq"))
    routed = L.route_rows(L.repair_new_flag(checked, first=L.first_claims(checked).checkpoint()))
    (routed.select("dt", "seq", "route", "pos", "reason", "record")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("dt").parquet(f"{out}/outputs"))
    result = spark.read.parquet(f"{out}/outputs").filter(
        (F.col("dt") >= first_dt) & (F.col("dt") <= last_dt))
    return result.select("seq", "route", "pos", "reason", "record")


def merge_first_visits(spark: SparkSession, batch: DataFrame, table: writers.VersionedTable,
                       out: str) -> DataFrame:
    """Repair one batch of log messages against the stored first-visit table,
    write the batch's routed outputs (overwriting an earlier run of the same
    batch), and write the upserted table as its next version.

    A stored device keeps its row; a device first claimed in the batch is
    added. Re-running with the same batch gives the same outputs and table.
    """
    known = table.read()
    checked = L.validate_logs(L.decode_logs(batch))
    routed = L.route_rows(L.repair_new_flag(checked, known=known))
    (routed.select(F.col("seq").alias("msg_id"), "route", "pos", "reason", "record")
           .write.mode("overwrite").partitionBy("route").parquet(out))
    new = L.first_visits(checked).join(known.select("mid"), "mid", "left_anti")
    merged = known.select("mid", "first_seq", "first_visit_date").unionByName(new)
    table.write(merged)
    return table.read()
