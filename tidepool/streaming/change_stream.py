"""Change-feed streams.

* Normalisation is stateless: changes of the selected databases become
  envelopes in a topic.
* The changelog appends the rows of a continuous select.
* The current-state table is upserted per batch (see `state_store`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.session import list_children, new_run_dir, read_table
from tidepool.sinks.topics import Topics
from tidepool.sources.topics import read_table_stream
from tidepool.streaming.follow import change_messages
from tidepool.streaming.replay import drive
from tidepool.streaming.state_store import StateStore


#: The topic of normalised changes.
CHANGE_TOPIC = "ods_base_db"


def start_normalize(stream: DataFrame, topics: Topics, checkpoint: str, databases: list[str],
                    trigger: dict | None = None, topic: str = CHANGE_TOPIC):
    """Start the change normalisation job: one envelope message per change of
    the listed databases. Production uses ``{"processingTime": "5 seconds"}``,
    which also checkpoints the read position every five seconds."""
    messages = change_messages(C.select_tables(C.read_changes(stream, databases), databases), topic)
    w = messages.writeStream.foreachBatch(lambda batch, n: topics.publish(batch, str(n))).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_envelopes(spark: SparkSession, topics: Topics, topic: str = CHANGE_TOPIC) -> DataFrame:
    """Envelopes published to a folder by :func:`start_normalize`, split back into fields."""
    v = F.try_parse_json(F.col("value"))
    return topics.read(spark, topic).select(
        F.col("msg_id").alias("seq"),
        F.try_variant_get(v, "$.operation", "string").alias("operation"),
        F.to_json(F.try_variant_get(v, "$.data", "variant")).alias("data"),
        F.try_variant_get(v, "$.database", "string").alias("database"),
        F.try_variant_get(v, "$.table", "string").alias("table"),
    )


def start_changelog(spark: SparkSession, stream: DataFrame, out: str, table: str, columns: list[tuple[str, str]],
                    checkpoint: str, trigger: dict | None = None):
    """Append the rows of a continuous select over `table` to `out`, each once.

    A change that is delivered again adds nothing, however late. What tells is
    the output itself: it is partitioned by binlog file, and a batch looks up its
    positions in the files it touches. Nothing else has to be remembered, and a
    batch's own files don't count, so a repeated batch replaces them."""
    typed = C.typed_changes(C.read_changes(stream, tables=[table]), table, columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = C.once_per_position(batch).persist()
        try:
            new = rows
            if any(n.startswith("file=") for n in list_children(spark, out)):
                touched = [r[0] for r in rows.select("file").distinct().collect()]  # a binlog file holds hours of changes
                seen = spark.read.parquet(out).filter((F.col("batch") != batch_id) & (F.col("file").isin(touched) | F.col("file").isNull()))
                seen = seen.select(*[F.col(c).alias(f"_{c}") for c in ("file", "pos_in_log", "row")])
                new = rows.join(seen, F.expr("file <=> _file and pos <=> _pos_in_log and row <=> _row"), "left_anti")
            (C.changelog(new).select(*[F.col(c) for c in ("file", "pos_in_log", "row", "pos", "row_kind", "image", "ts_ms")], F.lit(batch_id).alias("batch"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file", "batch").parquet(out))
        finally:
            rows.unpersist()

    w = typed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_current_state(stream: DataFrame, store: StateStore, table: str,
                        columns: list[tuple[str, str]], checkpoint: str,
                        trigger: dict | None = None, view: str | None = None):
    """Keep `store` current from a change stream of `table`. With `view`, the
    present rows (typed columns) are re-registered under that SQL name after
    every batch, in the store's session, so queries see the latest state."""
    typed = C.typed_changes(C.read_changes(stream, tables=[table]), table, columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.upsert(C.changelog(C.once_per_position(batch)), batch_id)
        if view is not None:
            store.read().select("image.*").createOrReplaceTempView(view)

    w = typed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def current_state_stream_run(spark: SparkSession, tables_dir: str, table: str,
                             columns: list[tuple[str, str]], key: str, chunks: int = 4,
                             view: str | None = None) -> DataFrame:
    """Replay the change topic through the current-state stream and return the
    stored table's present rows as typed columns (plus key_value)."""
    messages = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "current-state-stream")
    store = StateStore(spark, f"{base}/store", key)

    def start():
        s = read_table_stream(spark, f"{base}/source", messages.schema)
        return start_current_state(s, store, table, columns, f"{base}/checkpoint", view=view)

    drive(spark, messages, "msg_id", f"{base}/source", chunks, start)
    return store.read().select("key_value", "image.*")
