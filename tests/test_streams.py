"""Streams equal their batch versions, survive restarts, and ignore replays."""

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import forget_last_commit, rows_of
from tests.test_golden_logs import CASES
from tidepool.plans import changes, logs, streams
from tidepool.sinks.topics import Topics
from tidepool.sources.topics import read_table_stream
from tidepool.streaming.log_stream import start_log_split
from tidepool.streaming.replay import run_available

SCHEMA = "msg_id bigint, value string, arrived_at timestamp, topic string, kafka_partition int"


def _messages(spark, ids):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, v, t0 + dt.timedelta(seconds=i), "ods_app_log", 0) for i, v in CASES if i in ids]
    return spark.createDataFrame(rows, SCHEMA)


def test_restart_keeps_device_state_and_replay_adds_nothing(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    schema = _messages(spark, {1}).schema

    def start():
        return start_log_split(spark, read_table_stream(spark, src, schema), out, ck)

    _messages(spark, {1, 2, 3, 4}).write.mode("append").parquet(src)
    run_available(start)
    _messages(spark, set(range(5, 16))).write.mode("append").parquet(src)
    run_available(start)
    result = spark.read.parquet(out)
    flags = {r.msg_id: r.is_new for r in result.filter("route in ('start','page')").collect()}
    assert flags[5] == "0" and flags[4] == "1" and flags[2] == "0"
    before = rows_of(result.select("msg_id", "route", "pos", "record"))

    # Forget that the last batch was committed: the restarted job runs it again.
    forget_last_commit(ck)
    run_available(start)
    after = rows_of(spark.read.parquet(out).select("msg_id", "route", "pos", "record"))
    assert after == before


def test_log_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    batch = logs.app_log_split_job(spark, folder)
    stream = streams.app_log_split_resume(spark, folder)
    assert rows_of(stream, json_cols=("record",)) == rows_of(batch, json_cols=("record",))


def test_repair_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert rows_of(streams.repair_new_flag_stream(spark, folder)) == rows_of(
        logs.repair_new_flag(spark, folder))


def test_change_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    batch = changes.normalize_changes(spark, folder).filter(F.col("database") == "shopdb")
    assert rows_of(streams.change_feed_resume(spark, folder), json_cols=("data",)) == rows_of(
        batch, json_cols=("data",))


def test_current_state_stream_equals_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    assert rows_of(streams.current_state_stream(spark, folder), json_cols=("row_image",)) == rows_of(
        changes.current_state(spark, folder), json_cols=("row_image",))


def test_sql_table_matches_current_state(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    table = changes.user_info_sql_table(spark, folder)
    state = changes.current_state(spark, folder)
    assert table.count() == state.count()
    assert rows_of(spark.sql("SELECT id FROM user_info")) == rows_of(state.select(F.col("key_value").alias("id")))


def test_expiring_repair_forgets_idle_devices(spark, scratch):
    import datetime as dt
    from tidepool.plans.streams import IDLE_MS
    day = dt.timedelta(days=1)
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # made-up messages: device x claims, returns after 5 idle days and claims
    # again; device y claims twice a day apart
    rec = '{{"common":{{"mid":"{m}","is_new":"1"}},"page":{{"page_id":"home"}},"ts":{ts}}}'
    rows = [
        (1, rec.format(m="x", ts=1), t0),
        (2, rec.format(m="y", ts=2), t0),
        (3, rec.format(m="y", ts=3), t0 + day),
        (4, rec.format(m="x", ts=4), t0 + 5 * day),
        (5, rec.format(m="x", ts=5), t0 + 5 * day),
    ]
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    df = spark.createDataFrame([(i, v, t, "ods_app_log", 0) for i, v, t in rows], SCHEMA)
    df.filter("msg_id <= 3").write.mode("append").parquet(src)

    def start():
        return start_log_split(spark, read_table_stream(spark, src, df.schema), out, ck, idle_ms=IDLE_MS)

    run_available(start)
    df.filter("msg_id > 3").write.mode("append").parquet(src)
    run_available(start)
    flags = {r.msg_id: r.is_new for r in spark.read.parquet(out).filter("route = 'page'").collect()}
    assert flags == {1: "1", 2: "1", 3: "0", 4: "1", 5: "0"}


def test_change_streams_ignore_replayed_batches(spark, data_dir, scratch):
    from tidepool.plans.changes import USER_INFO, declared
    from tidepool.session import read_table
    from tidepool.streaming import change_stream as CS
    from tidepool.streaming.replay import replay_chunks

    folder = f"{data_dir}/sf0.01"
    m = read_table(spark, folder, "binlog_messages")
    src, sink = f"{scratch}/src", Topics(f"{scratch}/sink")
    cols = declared(spark, folder, USER_INFO)
    store = CS.StateStore(spark, f"{scratch}/store", "id", buckets=3)

    def start_norm():
        return CS.start_normalize(read_table_stream(spark, src, m.schema), sink, f"{scratch}/ck1", ["shopdb"])

    def start_state():
        return CS.start_current_state(read_table_stream(spark, src, m.schema), store, USER_INFO, cols,
                                      f"{scratch}/ck2")

    for _ in replay_chunks(m, "msg_id", src, 3):
        run_available(start_norm)
        run_available(start_state)
    norm_before = rows_of(CS.read_envelopes(spark, sink), json_cols=("data",))
    state_before = rows_of(store.read().select("key_value", "image.*"))
    forget_last_commit(f"{scratch}/ck1")
    forget_last_commit(f"{scratch}/ck2")
    run_available(start_norm)
    run_available(start_state)
    assert rows_of(CS.read_envelopes(spark, sink), json_cols=("data",)) == norm_before
    assert rows_of(store.read().select("key_value", "image.*")) == state_before
    batch = changes.current_state(spark, folder)
    assert len(state_before) == batch.count()


def test_seeded_state_stream_equals_batch_merge(spark, data_dir, scratch):
    from tidepool.plans.changes import USER_INFO, declared
    from tidepool.session import read_table
    from tidepool.streaming import change_stream as CS
    from tidepool.streaming.replay import drive

    folder = f"{data_dir}/sf0.01"
    cols = declared(spark, folder, USER_INFO)
    m = read_table(spark, folder, "binlog_messages")
    store = CS.StateStore(spark, f"{scratch}/store", "id", buckets=4)
    snap = read_table(spark, folder, "user_info_snapshot").select(
        *[F.col(n).cast(t).alias(n) for n, t in cols])
    store.seed(snap)

    def start():
        return CS.start_current_state(read_table_stream(spark, f"{scratch}/src", m.schema), store,
                                      USER_INFO, cols, f"{scratch}/ck")

    drive(spark, m, "msg_id", f"{scratch}/src", 4, start)
    streamed = store.read().select("image.*")
    assert rows_of(streamed) == rows_of(changes.merge_changes_into_table(spark, folder))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(1, 14), max_size=3))
def test_any_in_order_cut_gives_the_batch_result(spark, scratch, cuts):
    from tidepool.operators import logs as L
    run = f"{scratch}/{uuid.uuid4().hex}"
    msgs = _messages(spark, set(range(1, 16)))
    want = rows_of(L.route_rows(L.repair_new_flag(L.validate_logs(L.decode_logs(msgs))))
                   .select(F.col("seq").alias("msg_id"), "route", "pos", "record"), json_cols=("record",))

    def start():
        return start_log_split(spark, read_table_stream(spark, f"{run}/src", msgs.schema),
                               f"{run}/out", f"{run}/ck")

    bounds = [0, *sorted(cuts), 15]
    for lo, hi in zip(bounds, bounds[1:]):
        msgs.filter((F.col("msg_id") > lo) & (F.col("msg_id") <= hi)).write.mode("append").parquet(f"{run}/src")
        run_available(start)
    got = spark.read.parquet(f"{run}/out").select("msg_id", "route", "pos", "record")
    assert rows_of(got, json_cols=("record",)) == want
