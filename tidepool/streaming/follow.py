"""Publish a table's rows, then its changes without end, as one topic.

The hand-over from the snapshot to the changes happens once. A note beside the
checkpoint says that the snapshot is published and when its reading began. A
job that finds the note goes on with the changes. Without it the snapshot is
published (again), which replaces an unfinished one, or repeats message ids on
Kafka. Changes are read from the time before the snapshot was taken, so none
falls between the two.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DecimalType, StructField, TimestampNTZType, TimestampType

from tidepool.operators import changes as C
from tidepool.session import get_text, put_text
from tidepool.sinks.topics import Topics, message_id


def feed_value(field: StructField) -> Column:
    """A column as the change feed writes it: dates as days since 1970,
    timestamps as epoch milliseconds, decimals as text."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, DateType):
        c = F.unix_date(c)
    elif isinstance(field.dataType, (TimestampType, TimestampNTZType)):
        c = F.unix_millis(c.cast("timestamp"))
    elif isinstance(field.dataType, DecimalType):
        c = c.cast("string")
    return c.alias(field.name)


def snapshot_messages(snapshot: DataFrame, table: str, key: str, topic: str) -> DataFrame:
    """Every row of `table` (``database.table``) as a read, with msg_id 0."""
    database, name = table.split(".", 1)
    data = F.struct(*[feed_value(f) for f in snapshot.schema.fields])
    envelope = F.struct(F.lit(database).alias("database"), data.alias("data"), F.lit("read").alias("operation"), F.lit(name).alias("table"))
    return snapshot.select(F.lit(topic).alias("topic"), message_id(F.lit(f"snapshot-{table}"), key).alias("message_id"),
                           F.lit(0).cast("bigint").alias("msg_id"), F.to_json(envelope).alias("value"))


def change_messages(changes: DataFrame, topic: str) -> DataFrame:
    """Changes as envelopes, named by their position in the change topic."""
    envelopes = C.normalize_changes(changes)
    return envelopes.select(F.lit(topic).alias("topic"), message_id(F.lit("change"), "seq").alias("message_id"),
                            F.col("seq").alias("msg_id"), C.envelope_json(envelopes).alias("value"))


def start_follow(spark: SparkSession, snapshot: Callable[[], DataFrame], changes: Callable[[int], DataFrame], table: str, key: str,
                 topics: Topics, topic: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish `table`, then follow it.

    `snapshot` reads the table's present rows; it is called only where they
    are not published yet. `changes` gives the stream of change messages from
    an epoch time in milliseconds on; a stream that has a checkpoint goes on
    from there instead. `trigger` defaults to what is there.
    """
    note = f"{checkpoint}/snapshot-published"
    since = get_text(spark, note)
    if since is None:
        since = str(int(time.time() * 1000))
        topics.publish(snapshot_messages(snapshot(), table, key, topic), "snapshot")
        put_text(spark, note, since)
    stream = change_messages(C.read_changes(changes(int(since)), tables=[table]), topic)
    writer = stream.writeStream.foreachBatch(lambda batch, n: topics.publish(batch, str(n))).option("checkpointLocation", f"{checkpoint}/changes")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
