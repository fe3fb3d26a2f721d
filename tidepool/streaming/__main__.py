"""Run a streaming job until it is stopped.

    python -m tidepool.streaming logs --kafka k1:9092 --topic ods_app_log --publish k1:9092 --checkpoint /data/checkpoints/logs
    python -m tidepool.streaming changes --kafka k1:9092 --topic 'shop[.].*' --to /data/topics --checkpoint /data/checkpoints/changes
    python -m tidepool.streaming follow --folder /data/changes --snapshot /data/user_info --table shopdb.user_info --key id --to /data/topics ...
    python -m tidepool.streaming changelog --folder /data/changes --table shopdb.user_info --columns /data/table_columns --to /data/changelog ...
    python -m tidepool.streaming mirror --kafka k1:9092 --topic 'shop[.].*' --databases shopdb --to /data/copies ...

`logs` publishes launches, page views and impressions; `changes` the changes of
--databases as envelopes; `follow` a table's rows and then its changes;
`changelog` appends the change rows of a typed table to a folder; `mirror` keeps
a copy of every table of --databases in a folder. Messages come
from Kafka (--topic may be a pattern) or from a folder of Parquet files with the
same columns. After a failure the job starts again from its checkpoint.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.topics import Topics
from tidepool.sources.topics import read_kafka, read_table_stream
from tidepool.streaming.change_stream import CHANGE_TOPIC, start_changelog, start_normalize
from tidepool.streaming.follow import start_follow
from tidepool.streaming.log_stream import start_log_split
from tidepool.streaming.mirror import Mirror, start_mirror
from tidepool.streaming.supervise import supervise


def arguments(argv: list[str] | None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m tidepool.streaming", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=["logs", "changes", "follow", "changelog", "mirror"])
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="servers to read from")
    source.add_argument("--folder", help="folder of message files to read instead")
    p.add_argument("--topic", help="topic to read, as a pattern")
    sink = p.add_mutually_exclusive_group(required=True)
    sink.add_argument("--publish", help="Kafka servers to publish to")
    sink.add_argument("--to", help="folder to publish to instead")
    p.add_argument("--rejected", help="folder of rejected log messages; by default beside the checkpoint")
    p.add_argument("--checkpoint", required=True, help="folder that holds the job's position and state")
    p.add_argument("--databases", default="shopdb", help="databases of the changes, comma-separated")
    p.add_argument("--table", default="shopdb.user_info", help="table to follow")
    p.add_argument("--key", default="id", help="its key column")
    p.add_argument("--snapshot", help="table of its present rows")
    p.add_argument("--columns", help="table of declared columns (table_name, column_name, data_type, ordinal)")
    p.add_argument("--trigger", default="5 seconds", help="time between batches; 'once' ends when all there is has been read")
    p.add_argument("--restarts", type=int, default=3, help="how often to start again after failures")
    p.add_argument("--delay", type=float, default=2.0, help="seconds before a new start")
    args = p.parse_args(argv)
    if args.kafka and not args.topic:
        p.error("--kafka needs --topic")
    if args.job == "follow" and not args.snapshot or args.job == "changelog" and not (args.columns and args.to):
        p.error("follow needs --snapshot; changelog needs --columns and --to")
    if args.job == "mirror" and not args.to:
        p.error("mirror needs --to")
    return args


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    spark = SparkSession.builder.appName(f"tidepool {args.job}").config(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider").getOrCreate()
    topics = Topics(folder=args.to, servers=args.publish)
    trigger = {"availableNow": True} if args.trigger == "once" else {"processingTime": args.trigger}

    def messages(since_ms: int | None = None) -> DataFrame:
        if args.kafka:
            return read_kafka(spark, args.kafka, pattern=args.topic, since_ms=since_ms)
        return read_table_stream(spark, args.folder, spark.read.parquet(args.folder).schema)

    def start():
        if args.job == "logs":
            return start_log_split(spark, messages(), args.rejected or f"{args.checkpoint}/rejected", f"{args.checkpoint}/stream", trigger, topics=topics)
        if args.job == "changes":
            return start_normalize(messages(), topics, args.checkpoint, args.databases.split(","), trigger)
        if args.job == "follow":
            return start_follow(spark, lambda: spark.read.parquet(args.snapshot), messages, args.table, args.key, topics, CHANGE_TOPIC, args.checkpoint, trigger)
        if args.job == "mirror":
            return start_mirror(messages(), Mirror(spark, args.to), args.databases.split(","), args.checkpoint, trigger)
        declared = spark.read.parquet(args.columns).filter(F.col("table_name") == args.table).orderBy("ordinal").collect()
        return start_changelog(spark, messages(), args.to, args.table, [(r["column_name"], r["data_type"]) for r in declared], args.checkpoint, trigger)

    supervise(start, args.restarts, args.delay)


if __name__ == "__main__":
    main()
