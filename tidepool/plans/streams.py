"""Named streaming queries. Each replays the landed topic table through the
stream job, stopping and restarting it between ranges of arrival positions,
and returns what the job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.plans.changes import USER_INFO, declared, key_of
from tidepool.session import new_run_dir, read_table
from tidepool.sinks.topics import Topics
from tidepool.sources.topics import read_table_stream
from tidepool.streaming import change_stream as CS
from tidepool.streaming.follow import start_follow
from tidepool.streaming.log_stream import TOPICS, remembered_devices, start_log_split
from tidepool.streaming.mirror import Mirror, start_mirror
from tidepool.streaming.replay import drive, drive_timed

REPLAY_CHUNKS = 4

# Devices idle this long (event time) are forgotten by the expiring repair.
IDLE_MS = 3 * 24 * 3_600_000


def _run_log_stream(spark: SparkSession, tables_dir: str, idle_ms: int | None = None,
                    chunks: int = REPLAY_CHUNKS, base: str | None = None) -> DataFrame:
    m = read_table(spark, tables_dir, "app_log_messages")
    base = base or new_run_dir(spark, "log-stream")

    def start():
        s = read_table_stream(spark, f"{base}/source", m.schema)
        return start_log_split(spark, s, f"{base}/outputs", f"{base}/checkpoint", idle_ms=idle_ms)

    drive(spark, m, "msg_id", f"{base}/source", chunks, start)
    return spark.read.parquet(f"{base}/outputs")


def app_log_split_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_log_stream(spark, tables_dir)
    return out.select("msg_id", "route", "pos", "reason", "record")


def repair_new_flag_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _run_log_stream(spark, tables_dir)
    return out.filter(F.col("route").isin("start", "page")).select(
        F.col("msg_id").alias("seq"), "mid", "is_new", "repaired")


def log_stream_state_expiry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repair stream with device state dropped after three idle days:
    a device that comes back later may claim "new" once more."""
    out = _run_log_stream(spark, tables_dir, idle_ms=IDLE_MS)
    return out.filter(F.col("route").isin("start", "page")).select(
        F.col("msg_id").alias("seq"), "mid", "is_new", "repaired")


def log_topics_stream(spark: SparkSession, tables_dir: str, topics: dict[str, str] = TOPICS) -> DataFrame:
    """Launches, page views and impressions as a restarted stream publishes
    them to their topics, read back."""
    m = read_table(spark, tables_dir, "app_log_messages")
    base = new_run_dir(spark, "log-topics")

    published = Topics(f"{base}/topics")

    def start():
        source = read_table_stream(spark, f"{base}/source", m.schema)
        return start_log_split(spark, source, f"{base}/rejected", f"{base}/checkpoint", topics=published, names=topics)

    drive(spark, m, "msg_id", f"{base}/source", REPLAY_CHUNKS, start)
    return spark.read.parquet(f"{base}/topics").select("topic", "msg_id", "pos", "value")


def change_feed_normalize_job(spark: SparkSession, tables_dir: str, databases=("shopdb",)) -> DataFrame:
    """The job as it runs in production: a timed trigger, and the read position
    saved after every batch of a few files."""
    m = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "change-normalize")
    topics = Topics(f"{base}/topics")
    drive_timed(m, "msg_id", f"{base}/source", REPLAY_CHUNKS, lambda: CS.start_normalize(
        read_table_stream(spark, f"{base}/source", m.schema, max_files_per_trigger=1), topics, f"{base}/checkpoint", list(databases),
        trigger={"processingTime": "1 second"}))
    return CS.read_envelopes(spark, topics)


def change_feed_resume(spark: SparkSession, tables_dir: str, databases=("shopdb",)) -> DataFrame:
    """The same job, stopped and started again between parts of the feed."""
    m = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "change-normalize")
    topics = Topics(f"{base}/topics")
    drive(spark, m, "msg_id", f"{base}/source", REPLAY_CHUNKS, lambda: CS.start_normalize(
        read_table_stream(spark, f"{base}/source", m.schema), topics, f"{base}/checkpoint", list(databases)))
    return CS.read_envelopes(spark, topics)


def user_info_follow_stream(spark: SparkSession, tables_dir: str, topic: str = CS.CHANGE_TOPIC) -> DataFrame:
    """The rows of user_info, then its changes, as a restarted stream publishes
    them to one topic, read back."""
    m = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "user-info-follow")
    topics = Topics(f"{base}/topics")
    drive(spark, m, "msg_id", f"{base}/source", REPLAY_CHUNKS, lambda: start_follow(
        spark, lambda: read_table(spark, tables_dir, "user_info_snapshot"), lambda since: read_table_stream(spark, f"{base}/source", m.schema),
        USER_INFO, "id", topics, topic, f"{base}/checkpoint"))
    key = C.typed_value(F.try_variant_get(F.try_parse_json("value"), "$.data.id", "variant"), "bigint")
    return topics.read(spark, topic).select(F.col("msg_id").alias("seq"), key.alias("id"), "value")


def user_info_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of an endless select over user_info, as a restarted stream writes them."""
    m = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "user-info-changelog")
    columns = declared(spark, tables_dir, USER_INFO)
    drive(spark, m, "msg_id", f"{base}/source", REPLAY_CHUNKS, lambda: CS.start_changelog(
        spark, read_table_stream(spark, f"{base}/source", m.schema), f"{base}/changelog", USER_INFO, columns, f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/changelog").select(
        F.col("file").cast("string").alias("file"), "pos_in_log", "row", "pos", "row_kind", "image.id", "image.name", "image.phone_num")


def first_visits_from_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which devices the log job remembers and since when, read from its checkpoint."""
    base = new_run_dir(spark, "log-stream")
    _run_log_stream(spark, tables_dir, base=base)
    return remembered_devices(spark, f"{base}/checkpoint").select("mid", "first_visit_date")


def current_state_stream(spark: SparkSession, tables_dir: str, table: str = USER_INFO) -> DataFrame:
    cols = declared(spark, tables_dir, table)
    key = key_of(spark, tables_dir, table)
    state = CS.current_state_stream_run(spark, tables_dir, table, cols, key)
    image = F.struct(*[F.col(n) for n, _ in cols])
    return state.select(F.col("key_value").cast("bigint").alias("key_value"),
                        C.image_json(image).alias("row_image"))


def database_mirror_stream(spark: SparkSession, tables_dir: str, databases=("shopdb",)) -> DataFrame:
    """The present rows of every table of the databases, as a restarted stream
    keeps them from the change feed alone."""
    m = read_table(spark, tables_dir, "binlog_messages")
    base = new_run_dir(spark, "database-mirror")
    mirror = Mirror(spark, f"{base}/tables")
    drive(spark, m, "msg_id", f"{base}/source", REPLAY_CHUNKS, lambda: start_mirror(
        read_table_stream(spark, f"{base}/source", m.schema), mirror, list(databases), f"{base}/checkpoint"))
    return mirror.rows()
