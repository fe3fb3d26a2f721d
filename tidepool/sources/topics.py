"""Message topics as DataFrames with ``value: string`` and an arrival position.

Production reads Kafka; backfills and tests read a table with the same
columns, in batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.topics import id_in_headers


def read_log_topic(messages: DataFrame) -> DataFrame:
    """The log topic as text messages: seq (arrival position), value, arrived_at,
    kafka_partition. Nothing is dropped or altered."""
    return messages.select(
        F.col("msg_id").alias("seq"),
        "value",
        "arrived_at",
        "kafka_partition",
    )


def position(partition: Column, offset: Column) -> Column:
    """One number for a message's partition and offset. It keeps the order
    within a partition, and so that of a device whose messages all go to one.
    A topic of more than 4,096 partitions, where numbers would clash, fails."""
    refused = F.raise_error(F.concat(F.lit("partition beyond 4095: "), partition.cast("string"))).cast("long")
    return F.when(partition < 4096, offset * 4096 + partition).otherwise(refused)


def read_kafka(spark: SparkSession, bootstrap: str, topics: str | None = None,
               pattern: str | None = None, streaming: bool = True,
               starting_offsets: str = "earliest", since_ms: int | None = None, **options) -> DataFrame:
    """Kafka topic(s) with the columns of the landed tables.

    msg_id is unique within a topic and rises within each of its partitions;
    see :func:`position`. With `since_ms` a new stream starts at messages of
    that time. With the option includeHeaders=True there is also message_id,
    which tells repeated copies (see `sinks.topics`).
    """
    reader = spark.readStream if streaming else spark.read
    r = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    r = r.option("subscribePattern", pattern) if pattern else r.option("subscribe", topics)
    r = r.option("startingOffsets", starting_offsets) if since_ms is None else r.option("startingTimestamp", since_ms).option(
        "startingOffsetsByTimestampStrategy", "latest")
    for k, v in options.items():
        r = r.option(k, v)
    return r.load().select(
        position(F.col("partition"), F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("arrived_at"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        *([id_in_headers().alias("message_id")] if options.get("includeHeaders") else []),
    )


def read_table_stream(spark: SparkSession, path: str, schema,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest file first."""
    r = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(path)
