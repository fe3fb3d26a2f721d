"""The log job as a resumable stream.

Per micro-batch: decide the new-visitor repair of each claim against per-device
state kept in the checkpoint, decode and validate the messages, and
write the start, page, display and rejected outputs into a folder of that
batch id. Rewriting a batch's folder makes a replayed batch harmless, and the
state store makes a restarted job remember every device's claim.

Only claims, as (mid, seq, ts), take part in the decision; the messages
bypass it as text and meet the claims that are kept in the batch writer (one
query: a union of the two). Both are first dealt over all tasks by position,
as a source may hand over a batch in a few large parts. A message whose text
rules out a claim is parsed once, in the writer. A task first reduces a
device's claims to its earliest one, so a device that sends a third of all
messages comes to its state as one row from each task.

What is remembered of a device without expiry is its least claim, an aggregate
that Spark keeps by itself. With expiry, a state function follows its visits.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators import logs as L
from tidepool.sinks.topics import Topics, message_id

# The state functions below are the only Python run on executors; shipping
# them by value spares executors from installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECISION_SCHEMA = "seq long, kept boolean"
# With expiry: JSON of the devices in a group, each with first_seq, first_ts and last_seen_ms.
STATE_SCHEMA = "devices string"
#: A call of the state function has a cost of its own, so devices share calls.
DEVICE_GROUPS = 4096
VISIT_SCHEMA = "mid string, first_ms long, last_ms long, last_seen timestamp, seq long, ts long"


def visits(idle_ms: int):
    """Reduce rows of (mid, seq, ts, arrived_at, arrived_ms, claim) to visits:
    messages of a device between which it is never idle for over `idle_ms`. A
    visit has its first and last arrival and its earliest claim, if any."""

    def run(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            pdf = pdf.sort_values(["mid", "arrived_ms", "seq"], kind="stable")
            visit = ((pdf["mid"] != pdf["mid"].shift()) | (pdf["arrived_ms"].diff() > idle_ms)).cumsum()
            found = pdf.groupby(visit).agg(mid=("mid", "first"), first_ms=("arrived_ms", "min"), last_ms=("arrived_ms", "max"), last_seen=("arrived_at", "max"))
            claims = pdf[pdf["claim"]]
            first = claims.loc[claims.groupby(visit)["seq"].idxmin()] if len(claims) else claims
            first = first.set_index(visit.loc[first.index])
            yield found.assign(seq=first["seq"].astype("Int64"), ts=first["ts"].astype("Int64"))

    return run


def merge_visits(found: list[tuple], remembered: list | None, idle_ms: int) -> tuple[list | None, list[int]]:
    """What to remember of a device after its visits (first_ms, last_ms, seq, ts),
    in order of arrival: [first_seq, first_ts, last_seen_ms], or None. Also the
    claims that are kept: the first one of a device that is new, or was idle for
    over `idle_ms` (by arrival time)."""
    kept, best, last = [], None, remembered[2] if remembered else None
    for start, end, seq, ts in found:
        if last is not None and start - last > idle_ms:
            kept, best, remembered = kept + [best] * (best is not None), None, None
        if not pd.isna(seq) and not remembered and (best is None or seq < best[0]):
            best = int(seq), None if pd.isna(ts) else int(ts)
        last = int(end) if last is None else max(last, int(end))
    if best is not None:
        kept, remembered = [*kept, best], best
    return [*remembered[:2], last] if remembered else None, [seq for seq, _ in kept]


def _keep_first_claims(idle_ms: int):
    """Merge the visits of a group of devices in one micro-batch with what is
    remembered of them, and return the claims that are kept. Devices that never
    come back are forgotten once the watermark passes their last message plus
    `idle_ms`."""

    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        devices, kept = json.loads(state.get[0]) if state.exists else {}, []
        if not state.hasTimedOut:
            found = sorted((v for pdf in pdfs for v in zip(pdf["mid"], pdf["first_ms"], pdf["last_ms"], pdf["seq"], pdf["ts"])), key=lambda v: v[:2])
            for mid, visits_ in groupby(found, key=lambda v: v[0]):
                devices[mid], claims = merge_visits([v[1:] for v in visits_], devices.get(mid), idle_ms)
                kept += claims
        now = state.getCurrentWatermarkMs()
        devices = {mid: d for mid, d in devices.items() if d and d[2] + idle_ms > now}
        if devices:
            state.update((json.dumps(devices),))
            state.setTimeoutTimestamp(min(d[2] for d in devices.values()) + idle_ms)
        elif state.exists:
            state.remove()
        if kept:
            yield pd.DataFrame({"seq": kept, "kept": True})

    return fn


def may_claim() -> Column:
    """False only for messages whose text rules out a claim: JSON can write the
    flag's name and the text "1" otherwise only with a backslash, and a number
    starts with a digit or a minus."""
    # one pattern for both would try two ways at every character
    return F.coalesce(F.col("value").contains("\\") | F.col("value").rlike(r'"is_new"\s*:\s*("1"|[-0-9])'), F.lit(False))


def checked(messages: DataFrame, seq_col: str = "msg_id") -> DataFrame:
    return L.validate_logs(L.decode_logs(messages, seq_col))


def repair_decisions(messages: DataFrame, idle_ms: int | None = None) -> DataFrame:
    """The stateful half of the repair: the claims of a stream of messages that
    are kept. State is one row per claiming device and never expires. With
    `idle_ms` it does, every message counts as a sign of life, and a state row
    holds a group of devices."""
    if idle_ms is None:
        # a claim of an earlier batch goes first, even if its position is higher
        claims = checked(messages.filter(may_claim())).filter(L.is_claim()).select("mid", "seq", "ts", F.current_timestamp().alias("batch_time"))
        first = claims.groupBy("mid").agg(F.min(F.struct("batch_time", "seq", "ts")).alias("first"))
        return first.filter(F.col("first.batch_time") == F.current_timestamp()).select("first.seq", F.lit(True).alias("kept"))
    rows = checked(messages).filter("valid").select(
        "mid", "seq", "ts", "arrived_at", F.unix_millis("arrived_at").alias("arrived_ms"), L.is_claim().alias("claim"))
    # only what comes later than a device is remembered may miss its state
    found = rows.mapInPandas(visits(idle_ms), VISIT_SCHEMA).withWatermark("last_seen", f"{idle_ms} milliseconds")
    return found.withColumn("devices", F.pmod(F.xxhash64("mid"), F.lit(DEVICE_GROUPS))).groupBy("devices").applyInPandasWithState(
        _keep_first_claims(idle_ms), DECISION_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def remembered_devices(spark: SparkSession, checkpoint: str, tz: str = "UTC") -> DataFrame:
    """The devices that a log job remembers: mid, first_seq and the date of
    that claim in time zone `tz`. Only the job's checkpoint is read, and it
    stays as it is; a running job can go on meanwhile."""
    state = spark.read.format("statestore").load(checkpoint)
    if "groupState" in state.schema["value"].dataType.names:  # a job with expiry
        devices = F.from_json("value.groupState.devices", "map<string, array<bigint>>")
        state = state.select(F.explode(devices).alias("mid", "d")).select("mid", F.struct(F.col("d")[0].alias("seq"), F.col("d")[1].alias("ts")).alias("first"))
    else:
        state = state.select("key.*", "value.*").toDF("mid", "first")
    return state.select("mid", F.col("first.seq").alias("first_seq"), L.visit_date(F.col("first.ts"), tz).alias("first_visit_date"))


def with_decisions(messages: DataFrame, idle_ms: int | None = None) -> DataFrame:
    """Messages and kept claims in one stream, told apart by ``part``. Whether a
    message may be a claim is noted as ``may_claim``, so that its text is searched once."""
    # a batch may come in one large file, which a single task would parse
    messages = messages.repartition("msg_id")
    rows = messages.select(F.col("msg_id").alias("seq"), "value", may_claim().alias("may_claim"), F.lit("row").alias("part"))
    decisions = repair_decisions(messages, idle_ms).withColumn("part", F.lit("decision"))
    return rows.unionByName(decisions, allowMissingColumns=True)


def route_batch(batch: DataFrame) -> DataFrame:
    """Routed outputs of one micro-batch. Only messages that may be claims meet
    the kept ones; others keep their flag and are not shuffled."""
    rows = batch.filter(F.col("part") == "row").drop("kept", "part")
    kept = batch.filter(F.col("part") == "decision").select("seq", "kept")
    met = rows.filter("may_claim").join(kept, "seq", "left").unionByName(rows.filter("not may_claim"), allowMissingColumns=True)
    rep = checked(met.drop("may_claim"), "seq").withColumn("repaired", L.is_claim() & F.col("kept").isNull()).drop("kept")
    rep = rep.withColumn("is_new", F.when(F.col("repaired"), F.lit("0")).otherwise(F.col("is_new")))
    return L.route_rows(rep)


#: The topic of each published route.
TOPICS = {"start": "dwd_start_log", "page": "dwd_page_log", "display": "dwd_display_log"}


def publish_batch(topics: Topics, names: dict[str, str], rejected: str):
    """foreachBatch writer: each route goes to its topic, and rejects with their
    reason to the folder `rejected`. A replayed batch replaces its own files, or
    repeats its message ids on Kafka."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            routed = route_batch(batch)
            topic = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])[F.col("route")]
            topics.publish(routed.filter(topic.isNotNull()).select(
                topic.alias("topic"), message_id("route", "seq", "pos").alias("message_id"), F.col("seq").alias("msg_id"), "pos",
                F.col("record").alias("value")), str(batch_id))
            (checked(batch.filter("part = 'row'"), "seq").filter("not valid").select(F.col("seq").alias("msg_id"), "reason", "value")
                  .write.mode("overwrite").parquet(f"{rejected}/batch={batch_id}"))
        finally:
            batch.unpersist()

    return write


def write_batch_outputs(out: str):
    """foreachBatch writer: the batch's outputs replace ``out/batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            routed = route_batch(batch)
            (routed.select(F.col("seq").alias("msg_id"), "route", "pos", "reason", "record",
                           F.col("mid"), F.col("is_new"), F.col("repaired"), F.col("valid"))
                   .write.mode("overwrite").partitionBy("route")
                   .parquet(f"{out}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return write


def start_log_split(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None, idle_ms: int | None = None, topics: Topics | None = None, names: dict[str, str] = TOPICS):
    """Start the log split stream: S → (claims → state)
    → foreachBatch(join decisions, decode, validate, route and write). `trigger` defaults to
    availableNow. With `topics` the outputs are published there, each route
    under its name, and `out` gets the rejects."""
    writer = publish_batch(topics, names, out) if topics else write_batch_outputs(out)
    w = with_decisions(stream, idle_ms).writeStream.foreachBatch(writer).option(
        "checkpointLocation", checkpoint).outputMode("update" if idle_ms is None else "append")
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()
