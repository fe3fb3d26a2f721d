"""What the log stream remembers of devices, and what it costs to remember it."""

import datetime as dt

from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.sources.topics import read_table_stream
from tidepool.streaming import log_stream as S
from tidepool.streaming.replay import run_available

SCHEMA = "msg_id bigint, value string, arrived_at timestamp, topic string, kafka_partition int"


def claims(spark, *rows):
    """Made-up messages in which devices claim to be new."""
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    text = '{"common":{"mid":"%s","is_new":"1"},"page":{"page_id":"home"},"ts":%d}'
    return spark.createDataFrame([(i, text % (mid, i), at, "t", 0) for i, mid in rows], SCHEMA)


def run(spark, scratch, rows, idle_ms=None):
    rows.write.mode("append").parquet(f"{scratch}/source")
    run_available(lambda: S.start_log_split(spark, read_table_stream(spark, f"{scratch}/source", rows.schema), f"{scratch}/out", f"{scratch}/state", idle_ms=idle_ms))


def test_no_spelling_of_a_claim_is_missed(spark):
    flags = ['"is_new":"1"', '"is_new" :\t1', '"is_new":\n"1"', '"is_new":1.0', '"is_new":10e-1', r'"\u0069s_new":"1"', r'"is_new":"\u0031"', '"is_new":"0"', '"is_new":null', '"x":"1"']
    rows = spark.createDataFrame([(i, '{"common":{"mid":"m",%s},"page":{"page_id":"p"}}' % f) for i, f in enumerate(flags)], "msg_id long, value string")
    found = {r["seq"]: r["may"] for r in S.checked(rows).filter(L.is_claim()).select("seq", S.may_claim().alias("may")).collect()}
    assert {0, 1, 2, 5, 6} <= set(found) and all(found.values())
    assert [r[0] for r in rows.filter(~S.may_claim()).select("msg_id").orderBy("msg_id").collect()] == [7, 8, 9]


def test_the_writer_does_not_search_texts_again(spark):
    messages = claims(spark, (1, "a"), (2, "a")).select(F.col("msg_id").alias("seq"), "value", S.may_claim().alias("may_claim"), F.lit("row").alias("part"), F.lit(None).cast("boolean").alias("kept"))
    batch = spark.createDataFrame(messages.collect(), messages.schema)
    decided = batch.limit(1).select("seq", F.lit(None).cast("string").alias("value"), F.lit(None).cast("boolean").alias("may_claim"), F.lit("decision").alias("part"), F.lit(True).alias("kept"))
    routed = S.route_batch(batch.union(decided))
    assert "is_new\"" not in routed._jdf.queryExecution().optimizedPlan().toString()
    assert len(routed.collect()) == 2


def test_devices_without_expiry_need_no_python(spark, scratch):
    claims(spark, (1, "a")).write.parquet(f"{scratch}/source")
    stream = read_table_stream(spark, f"{scratch}/source", SCHEMA)
    assert "Pandas" not in S.repair_decisions(stream)._jdf.queryExecution().analyzed().toString()


def test_a_late_claim_with_a_lower_position_is_repaired(spark, scratch):
    run(spark, scratch, claims(spark, (5, "a"), (6, "a")))
    run(spark, scratch, claims(spark, (2, "a"), (7, "b")))
    flags = {r["msg_id"]: r["is_new"] for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert flags == {5: "1", 6: "0", 2: "0", 7: "1"}
    assert {(r["mid"], r["first_seq"]) for r in S.remembered_devices(spark, f"{scratch}/state").collect()} == {("a", 5), ("b", 7)}


def test_messages_of_one_file_are_dealt_over_tasks(spark, scratch):
    claims(spark, *[(i, f"d{i}") for i in range(800)]).coalesce(1).write.parquet(f"{scratch}/source")
    sizes = []

    def count(batch, _):
        sizes.extend(r["count"] for r in batch.filter("part = 'row'").groupBy(F.spark_partition_id()).count().collect())

    stream = S.with_decisions(read_table_stream(spark, f"{scratch}/source", SCHEMA))
    run_available(lambda: stream.writeStream.foreachBatch(count).outputMode("update").option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True).start())
    assert sum(sizes) == 800 and max(sizes) < 200


def test_expiring_devices_share_state_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(S, "DEVICE_GROUPS", 2)
    run(spark, scratch, claims(spark, *[(i, f"d{i % 10}") for i in range(20)]), idle_ms=86_400_000)
    assert spark.read.format("statestore").load(f"{scratch}/state").count() == 2
    assert {(r["mid"], r["first_seq"]) for r in S.remembered_devices(spark, f"{scratch}/state").collect()} == {(f"d{i}", i) for i in range(10)}
    assert spark.read.parquet(f"{scratch}/out").filter(F.col("is_new") == "1").count() == 10
