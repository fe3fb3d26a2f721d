"""Streams that follow a table, against their batch versions, stopped at any point."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import forget_last_commit, json_value, rows_of
from tidepool.plans import changes, logs, streams
from tidepool.session import read_table
from tidepool.sinks.topics import Topics, first_deliveries, id_in_headers, kafka_messages, message_id
from tidepool.sources.topics import read_table_stream
from tidepool.streaming import change_stream as CS
from tidepool.streaming.__main__ import main
from tidepool.streaming.follow import start_follow
from tidepool.streaming.replay import replay_chunks, run_available
from tidepool.streaming.supervise import supervise


def envelopes_of(spark, folder):
    """Snapshot rows in the feed's form, then all changes, as (seq, envelope)."""
    rows = []
    for r in read_table(spark, folder, "user_info_snapshot").select(
            "*", F.unix_date("birthday").alias("_b"), F.unix_millis("create_time").alias("_c"), F.unix_millis("operate_time").alias("_o")).collect():
        data = r.asDict()
        data |= {"birthday": data.pop("_b"), "create_time": data.pop("_c"), "operate_time": data.pop("_o")}
        rows.append((0, data))
    out = [(seq, json_value(json.dumps({"operation": "read", "database": "shopdb", "table": "user_info", "data": data}))) for seq, data in rows]
    for r in changes.normalize_changes(spark, folder).filter("database = 'shopdb' and table = 'user_info'").collect():
        out.append((r["seq"], json_value(json.dumps({"operation": r["operation"], "database": "shopdb", "table": "user_info", "data": json.loads(r["data"])}))))
    return sorted(out, key=repr)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_follow_stream_holds_snapshot_and_changes_once(spark, data_dir, table_set):
    found = streams.user_info_follow_stream(spark, f"{data_dir}/{table_set}")
    assert sorted(((r["seq"], json_value(r["value"])) for r in found.collect()), key=repr) == envelopes_of(spark, f"{data_dir}/{table_set}")
    if table_set == "sf0.01":
        assert found.filter("id is null").count() == 0


def test_follow_stream_stopped_before_during_and_after_the_snapshot(spark, data_dir, scratch, monkeypatch):
    folder, topics, read = f"{data_dir}/sf0.001", Topics(f"{scratch}/topics"), []
    m = read_table(spark, folder, "binlog_messages")
    parts = replay_chunks(m, "msg_id", f"{scratch}/source", 3)
    next(parts)

    def start():
        def snapshot():
            read.append(1)
            return read_table(spark, folder, "user_info_snapshot")
        return start_follow(spark, snapshot, lambda since: read_table_stream(spark, f"{scratch}/source", m.schema), "shopdb.user_info", "id",
                            topics, "t", f"{scratch}/checkpoint")

    whole = Topics.publish

    def broken(self, messages, batch):
        whole(self, messages.limit(3), batch)
        raise OSError("stopped while it writes")

    monkeypatch.setattr(Topics, "publish", broken)
    with pytest.raises(OSError):
        start()  # during the snapshot
    monkeypatch.setattr(Topics, "publish", whole)
    run_available(start)
    for _ in parts:
        run_available(start)
    forget_last_commit(f"{scratch}/checkpoint/changes")
    run_available(start)  # repeats the last batch
    assert len(read) == 2  # not read again once it is published
    assert sorted(((r["msg_id"], json_value(r["value"])) for r in topics.read(spark, "t").collect()), key=repr) == envelopes_of(spark, folder)


def test_a_repeated_batch_adds_no_new_ids(spark):
    rows = spark.createDataFrame([(1, 0, "a"), (1, 1, "a"), (2, 0, "é"), (11, 0, "b")], "seq long, pos int, value string").select(
        F.lit("t").alias("topic"), message_id("seq", "pos").alias("message_id"), "value")
    sent = kafka_messages(rows)
    assert sent.dtypes == [("topic", "string"), ("value", "string"), ("headers", "array<struct<key:string,value:binary>>")]
    received = sent.unionByName(kafka_messages(rows)).withColumn("message_id", id_in_headers())
    assert received.count() == 8
    assert rows_of(first_deliveries(received).select("topic", "message_id", "value")) == rows_of(rows)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_changelog_stream_equals_batch(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    columns = ["file", "pos_in_log", "row", "pos", "row_kind", "id", "name", "phone_num"]
    want = changes._changelog(spark, folder, changes.USER_INFO).select(*columns[:5], "image.id", "image.name", "image.phone_num")
    found = streams.user_info_changelog_stream(spark, folder)
    assert found.columns == columns and rows_of(found) == rows_of(want)


def test_changelog_stream_knows_old_deliveries(spark, data_dir, scratch):
    """Every change is delivered once more, batches later, and a batch is repeated."""
    folder = f"{data_dir}/sf0.001"
    m, columns = read_table(spark, folder, "binlog_messages"), changes.user_info_columns(spark, folder)
    start = lambda: CS.start_changelog(spark, read_table_stream(spark, f"{scratch}/source", m.schema), f"{scratch}/log", changes.USER_INFO, columns, f"{scratch}/checkpoint")
    for _ in replay_chunks(m.unionByName(m.withColumn("msg_id", F.col("msg_id") + 10**6)), "msg_id", f"{scratch}/source", 5):
        run_available(start)
    forget_last_commit(f"{scratch}/checkpoint")
    run_available(start)
    want = changes._changelog(spark, folder, changes.USER_INFO)
    keys = ["file", "pos_in_log", "row", "pos", "row_kind"]
    assert rows_of(spark.read.parquet(f"{scratch}/log").select(*keys, "image.id")) == rows_of(want.select(*keys, "image.id"))


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_remembered_devices_equal_first_visits(spark, data_dir, table_set):
    folder = f"{data_dir}/{table_set}"
    assert rows_of(streams.first_visits_from_state(spark, folder)) == rows_of(logs.first_visits(spark, folder).select("mid", "first_visit_date"))


def test_job_starts_again_after_failures(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/source")
    tries = []

    def start():
        def write(batch, n):
            tries.append(n)
            if len(tries) < 3:
                raise OSError("made up")
        return spark.readStream.schema("id long").parquet(f"{scratch}/source").writeStream.foreachBatch(write).option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()

    with pytest.raises(StreamingQueryException):
        supervise(start, restarts=1, delay_s=0)
    supervise(start, restarts=1, delay_s=0)
    assert tries == [0, 0, 0]


def test_commands(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    common = ["--trigger", "once", "--to"]
    read_table(spark, folder, "app_log_messages").write.parquet(f"{scratch}/logs")
    read_table(spark, folder, "binlog_messages").write.parquet(f"{scratch}/changes")
    main(["logs", "--folder", f"{scratch}/logs", *common, f"{scratch}/a", "--checkpoint", f"{scratch}/ck1"])
    main(["changes", "--folder", f"{scratch}/changes", *common, f"{scratch}/b", "--checkpoint", f"{scratch}/ck2"])
    main(["follow", "--folder", f"{scratch}/changes", *common, f"{scratch}/c", "--checkpoint", f"{scratch}/ck3", "--snapshot", f"{folder}/user_info_snapshot.parquet"])
    main(["changelog", "--folder", f"{scratch}/changes", *common, f"{scratch}/d", "--checkpoint", f"{scratch}/ck4", "--columns", f"{folder}/table_columns.parquet"])
    routed = logs.app_log_split_job(spark, folder).filter("route != 'rejected'")
    assert spark.read.parquet(f"{scratch}/a").count() == routed.count()
    assert spark.read.parquet(f"{scratch}/b").count() == changes.normalize_changes(spark, folder).filter("database = 'shopdb'").count()
    assert spark.read.parquet(f"{scratch}/c").count() == len(envelopes_of(spark, folder))
    assert spark.read.parquet(f"{scratch}/d").count() == changes.changelog(spark, folder).count()
