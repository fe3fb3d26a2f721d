"""Published message topics: Kafka topics, or a folder for each topic.

A stream repeats its last batch after a crash. In a folder the repeated batch
replaces itself. Kafka keeps every copy, so each message carries an id that is
the same in all its copies, and readers drop what they have seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Message header that holds the id.
ID_HEADER = "message-id"


def message_id(*parts: str | Column) -> Column:
    """An id made of what names a message in its source, such as its position there."""
    return F.concat_ws("-", *[F.col(p).cast("string") if isinstance(p, str) else p for p in parts])


def kafka_messages(messages: DataFrame) -> DataFrame:
    """Messages as Kafka's writer takes them, without a key."""
    header = F.struct(F.lit(ID_HEADER).alias("key"), F.encode("message_id", "UTF-8").alias("value"))
    return messages.select("topic", "value", F.array(header).alias("headers"))


def id_in_headers() -> Column:
    """The id of a message read from Kafka with its headers; null if it has none."""
    return F.get(F.filter("headers", lambda h: h["key"] == ID_HEADER), F.lit(0))["value"].cast("string")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """`messages` without repeated copies; on a stream, `messages` needs a
    watermark, and copies that come later than it are not recognised."""
    keys = ["topic", "message_id"]
    return messages.dropDuplicatesWithinWatermark(keys) if messages.isStreaming else messages.dropDuplicates(keys)


@dataclass
class Topics:
    """Where messages go: the Kafka `servers`, or `folder`."""

    folder: str | None = None
    servers: str | None = None

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Publish rows of topic, message_id and value; rows with a null value
        are left out. All topics are written in one pass. A folder also keeps
        the other columns, and a repeated `batch` replaces its own files."""
        rows = messages.filter("value is not null")
        if self.servers:
            kafka_messages(rows).write.format("kafka").option("kafka.bootstrap.servers", self.servers).save()
        else:
            (rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("topic", "batch").parquet(self.folder))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """All messages of a topic that is a folder."""
        return spark.read.parquet(f"{self.folder}/topic={topic}").drop("batch")
