"""Named log queries. Each takes (spark, tables_dir) and returns a DataFrame.

`tables_dir` holds the landed tables as ``<name>.parquet``. Jobs that need a
folder of their own create it under the shared checkpoint folder.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.functions.timefn import day_of_ms, day_of_ts, epoch_ms, timestamp_of_ms
from tidepool.operators import logs as L
from tidepool.operators.ranking import neighbors_by_key, top_k_per_group
from tidepool.session import Scratch, new_run_dir, read_table, scratch, shared_dir
from tidepool.sinks import writers

def _doc():
    """The parsed record (a variant column)."""
    return F.col("doc")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_log_messages")


def checked_logs(spark: SparkSession, messages: DataFrame) -> DataFrame:
    """Decoded and validated logs."""
    return L.validate_logs(L.decode_logs(messages))


#: Most devices whose first claims are sent to all tasks.
FEW_DEVICES = 1_000_000


def repaired_logs(spark: SparkSession, messages: DataFrame, only: str = "true") -> tuple[DataFrame, DataFrame]:
    """Decoded and validated logs for which `only` holds, with repaired flags,
    and the first claims that decide. These come from a first pass over all
    logs and are checkpointed, one short row for a device. The log itself is
    read again rather than stored: parsing a message again costs less than
    writing and reading a second log."""
    checked = checked_logs(spark, messages)
    shared_dir(spark)
    first = L.first_claims(checked).checkpoint()
    few = first.limit(FEW_DEVICES + 1).count() <= FEW_DEVICES
    return L.repair_new_flag(checked.filter(only), first=first, few=few), first


def reported_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid message routed, for reports that don't look at the
    new-visitor flag: one pass in which nothing is repaired or stored."""
    checked = checked_logs(spark, _messages(spark, tables_dir)).filter("valid")
    routed = L.route_rows(checked.withColumn("repaired", F.lit(False)), with_record=False)
    return routed.withColumn("day", day_of_ms(F.col("ts")))


# --- operators exposed as queries -------------------------------------------------

def read_log_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tidepool.sources.topics import read_log_topic as read
    return read(_messages(spark, tables_dir))


def decode_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = L.decode_logs(_messages(spark, tables_dir))
    return d.select("seq", F.when(_doc().isNotNull(), F.col("value")).alias("record"),
                    "mid", "is_new", "ts")


def validate_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flag and reason per message; rejects are also quarantined with
    their raw value."""
    checked = checked_logs(spark, _messages(spark, tables_dir))
    quarantine = new_run_dir(spark, "log-quarantine")
    (checked.filter(~F.col("valid"))
            .select("seq", "reason", "value", "arrived_at")
            .write.partitionBy("reason").parquet(quarantine))
    return checked.select("seq", "valid", "reason")


def dedupe_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First delivery of each distinct message text, with its number of copies.
    The grouping is a hash aggregation on the text, combined map-side."""
    m = _messages(spark, tables_dir)
    return m.groupBy("value").agg(
        F.min("msg_id").alias("msg_id"),
        F.min_by("arrived_at", "msg_id").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    ).select("msg_id", "value", "arrived_at", "copies")


def repair_new_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = checked_logs(spark, _messages(spark, tables_dir))
    flags = Scratch(spark, "flags").keep(checked.filter("valid").select("seq", "mid", "is_new", "ts", "valid"))
    return L.repair_new_flag(flags).select("seq", "mid", "is_new", "repaired")


def first_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = L.validate_logs(L.decode_logs(_messages(spark, tables_dir)))
    return L.first_visits(checked)


def new_visitors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    fv = first_visits(spark, tables_dir)
    return fv.groupBy("first_visit_date").agg(F.count(F.lit(1)).alias("devices"))


def start_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep, _ = repaired_logs(spark, _messages(spark, tables_dir), "valid and is_start")
    return rep.select("seq", L.record_text().alias("record"))


def page_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep, _ = repaired_logs(spark, _messages(spark, tables_dir), "valid and not is_start")
    return rep.select("seq", L.record_text().alias("record"))


def display_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions as records. They carry no flag, so nothing is repaired."""
    r = L.route_rows(checked_logs(spark, _messages(spark, tables_dir)).filter("valid and not is_start").withColumn("repaired", F.lit(False)))
    return r.filter(F.col("route") == "display").select("seq", "pos", "record")


def explode_displays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions as they stand, with the parent's page id beside them."""
    checked = checked_logs(spark, _messages(spark, tables_dir))
    pages = checked.filter(F.col("valid") & ~F.col("is_start"))
    return pages.select("seq", "page_id", F.posexplode("displays").alias("pos", "element")).select(
        "seq", F.col("pos").cast("int").alias("pos"),
        F.to_json("element").alias("display"), "page_id",
    )


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rep, _ = repaired_logs(spark, _messages(spark, tables_dir), "valid")
    return rep.select("seq", L.record_text().alias("value"))


def log_common_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The common block of valid records as typed columns, flag after repair."""
    rep, _ = repaired_logs(spark, _messages(spark, tables_dir), "valid")
    fields = ["uid", "ar", "ba", "ch", "md", "os", "vc"]
    return rep.select(
        "seq", "mid",
        *[jsonv.get(_doc(), f"$.common.{f}").alias(f) for f in fields],
        "is_new",
        F.when(F.col("is_start"), F.lit("start")).otherwise(F.lit("page")).alias("kind"),
        "page_id", "ts",
        timestamp_of_ms(F.col("ts")).alias("event_time"),
    )


def app_log_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log job as a batch: decode, reject, repair, and write the start,
    page, display and rejected outputs (one folder per route) plus the device
    first-visit table that a later run starts from."""
    out = new_run_dir(spark, "app-log-split")
    repaired, first = repaired_logs(spark, _messages(spark, tables_dir))
    routed = L.route_rows(repaired)
    (routed.select(F.col("seq").alias("msg_id"), "route", "pos", "reason", "record",
                   F.when(F.col("route") == "rejected", F.col("value")).alias("raw_value"))
           .write.partitionBy("route").parquet(f"{out}/outputs"))
    L.dated(first).write.parquet(f"{out}/first_visits")
    return spark.read.parquet(f"{out}/outputs").select("msg_id", "route", "pos", "reason", "record")


# --- reports -------------------------------------------------------------------

def daily_log_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Launches, page views, impressions and new visitors per day. A day's new
    visitors are the first claims dated that day."""
    route = F.col("route")
    counts = reported_logs(spark, tables_dir).groupBy("day").agg(
        F.count(F.when(route == "start", 1)).alias("launches"),
        F.count(F.when(route == "page", 1)).alias("page_views"),
        F.count(F.when(route == "display", 1)).alias("impressions"))
    new = first_visits(spark, tables_dir).groupBy(F.col("first_visit_date").alias("day")).agg(F.count("*").alias("new_visitors"))
    return counts.unionByName(new, allowMissingColumns=True).groupBy("day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("launches", "page_views", "impressions", "new_visitors")])


def flag_repair_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims per arrival day: kept, rewritten, and of how many devices. A
    device's claims are counted per day first; only its first one is kept."""
    checked = checked_logs(spark, _messages(spark, tables_dir))
    per_device = checked.filter(L.is_claim()).groupBy("mid", day_of_ts(F.col("arrived_at")).alias("day")).agg(
        F.count("*").alias("n"), F.min("seq").alias("first"))
    kept = (F.col("first") == F.min("first").over(Window.partitionBy("mid"))).cast("bigint")
    return per_device.withColumn("kept", kept).groupBy("day").agg(
        F.sum("n").alias("claims"), F.sum("kept").alias("kept"), F.sum(F.col("n") - F.col("kept")).alias("rewritten"),
        F.count(F.when(F.col("n") > F.col("kept"), 1)).alias("devices"))


def rejected_logs_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = checked_logs(spark, _messages(spark, tables_dir))
    rej = checked.filter(~F.col("valid"))
    return rej.groupBy(day_of_ts(F.col("arrived_at")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.min("seq").alias("example_seq")
    )


def late_log_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = checked_logs(spark, _messages(spark, tables_dir))
    v = checked.filter(F.col("valid") & F.col("ts").isNotNull())
    delay = F.try_subtract(epoch_ms(F.col("arrived_at")), F.col("ts"))  # null where ts is absurd; its sign decides then
    return v.groupBy(day_of_ts(F.col("arrived_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.coalesce(delay > 3_600_000, F.col("ts") < 0), 1)).alias("late"),
        F.count(F.when(F.coalesce(delay < 0, F.col("ts") > 0), 1)).alias("ahead"),
        F.max(delay).alias("max_delay_ms"),
    )


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reported_logs(spark, tables_dir).filter(F.col("route") == "page")
    return r.groupBy("day", "page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("mid").alias("devices")
    )


def display_counts_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reported_logs(spark, tables_dir).filter(F.col("route") == "display")
    item = jsonv.get(F.col("element"), "$.item")
    return r.groupBy("day", "page_id", item.alias("item")).agg(
        F.count(F.lit(1)).alias("impressions")
    )


def launch_entries_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reported_logs(spark, tables_dir).filter(F.col("route") == "start")
    lt = jsonv.get(_doc(), "$.start.loading_time", "variant")
    numeric = jsonv.variant_kind(lt).isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") \
        | jsonv.variant_kind(lt).startswith("DECIMAL")
    loading = F.when(numeric, F.try_variant_get(lt, "$", "double"))
    return r.groupBy("day", jsonv.get(_doc(), "$.start.entry").alias("entry")).agg(
        F.count(F.lit(1)).alias("launches"), F.avg(loading).alias("avg_loading_ms")
    )


def page_transitions_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reported_logs(spark, tables_dir).filter(F.col("route") == "page")
    return r.groupBy(
        "day",
        jsonv.get(_doc(), "$.page.last_page_id").alias("from_page"),
        F.col("page_id").alias("to_page"),
    ).agg(F.count(F.lit(1)).alias("moves"))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and day: launches, page views, impressions, and whether the
    day is the device's first-visit day."""
    r = reported_logs(spark, tables_dir)
    route = F.col("route")
    act = r.groupBy("mid", "day").agg(
        F.count(F.when(route == "start", 1)).alias("launches"),
        F.count(F.when(route == "page", 1)).alias("page_views"),
        F.count(F.when(route == "display", 1)).alias("impressions"),
    ).filter((F.col("launches") + F.col("page_views")) > 0)
    fv = first_visits(spark, tables_dir).select("mid", "first_visit_date")
    joined = act.join(fv, "mid", "left")
    return joined.select(
        "mid", "day", "launches", "page_views", "impressions",
        F.coalesce(F.col("day") == F.col("first_visit_date"), F.lit(False)).alias("first_visit"),
    )


def top_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest devices per arrival day, ranked in two rounds so that no
    task holds all devices of a day."""
    checked = checked_logs(spark, _messages(spark, tables_dir))
    per = checked.filter("valid").groupBy(day_of_ts(F.col("arrived_at")).alias("day"), "mid").agg(
        F.count(F.lit(1)).alias("messages")
    )
    top = top_k_per_group(per, ["day"], [F.col("messages").desc(), F.col("mid").asc()], 10,
                          tie_key="mid")
    return top.select("day", F.col("rank").cast("int").alias("rank"), "mid", "messages")


def approx_daily_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = checked_logs(spark, _messages(spark, tables_dir))
    return checked.filter("valid").groupBy(day_of_ts(F.col("arrived_at")).alias("day")).agg(
        F.approx_count_distinct("mid", 0.01).alias("devices")
    )


def approx_page_dwell_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reported_logs(spark, tables_dir).filter(F.col("route") == "page")
    dt = jsonv.get(_doc(), "$.page.during_time", "variant")
    kind = jsonv.variant_kind(dt)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    during = F.when(numeric, F.try_variant_get(dt, "$", "bigint"))
    q = r.filter(during.isNotNull()).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.percentile_approx(during, [0.5, 0.95], 10000).alias("_q"),
    )
    return q.select("page_id", "views", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many devices first seen on a day are active so many days later."""
    first = first_visits(spark, tables_dir).filter(F.col("first_visit_date").isNotNull()).select("mid", "first_visit_date")
    days = reported_logs(spark, tables_dir).filter(F.col("route").isin("start", "page") & F.col("day").isNotNull()).select("mid", "day").distinct()
    after = F.datediff(F.col("day").try_cast("date"), F.col("first_visit_date").try_cast("date"))
    active = first.join(days, "mid").withColumn("days_after", after).filter("days_after >= 0").groupBy(
        "first_visit_date", "days_after").agg(F.count("*").alias("active_devices"))
    cohorts = first.groupBy("first_visit_date").agg(F.count("*").alias("cohort_devices"))
    return active.join(cohorts, "first_visit_date").select("first_visit_date", "days_after", "cohort_devices", "active_devices")


#: Characters with the Unicode property White_Space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_keyword(text: str | None) -> str | None:
    """One form for spellings that differ in case, width, composition or blanks."""
    return None if text is None else WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", text).lower()).strip(" ")


def search_keywords_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches and searching devices per day and keyword. Spellings are
    counted before their forms are unified, each distinct one once a device."""
    def unify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([plain_keyword(t.as_py()) for t in batch["item"]], pa.string())
            yield batch.set_column(batch.schema.get_field_index("item"), "item", found)

    page = reported_logs(spark, tables_dir).filter((F.col("route") == "page") & (jsonv.get(_doc(), "$.page.item_type") == "keyword"))
    typed = page.select("day", "mid", jsonv.get(_doc(), "$.page.item").alias("item")).groupBy("day", "mid", "item").agg(F.count("*").alias("n"))
    unified = typed.mapInArrow(unify, typed.schema).filter("item != ''")
    return unified.groupBy("day", F.col("item").alias("keyword"), "mid").agg(F.sum("n").alias("n")).groupBy("day", "keyword").agg(
        F.sum("n").alias("searches"), F.count("mid").alias("devices"))


# Inactivity that ends a visit.
SESSION_GAP_MS = 30 * 60 * 1000


def log_sessions_daily(spark: SparkSession, tables_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Visits per day: a device's page views (by event time, then arrival)
    form one visit until a gap of more than `gap_ms`. Per day of the visit's
    first page: visits, page views, mean pages per visit and mean visit length.

    Both passes over each device's pages are segmented scans, so a device with
    a third of all pages is still spread over many tasks.
    """
    pages = (reported_logs(spark, tables_dir)
             .filter((F.col("route") == "page") & F.col("ts").isNotNull())
             .select("mid", "ts", "seq"))
    order = ["ts", "seq"]
    with scratch(spark, "visits") as tables:
        nb = neighbors_by_key(spark, tables.keep(pages), "mid", order, carry=["ts"])
    flagged = nb.withColumn(
        "new_visit", F.coalesce(F.try_subtract("ts", "prev_ts") > gap_ms, F.lit(True)))
    numbered = neighbors_by_key(spark, flagged.drop("prev_ts", "next_ts", "number"), "mid", order,
                                carry=[], counted="new_visit")
    visits = numbered.groupBy("mid", "number").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("pages"))
    return visits.groupBy(day_of_ms(F.col("start_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("pages").alias("page_views"),
        F.avg("pages").alias("avg_pages"),
        F.avg(F.col("end_ts") - F.col("start_ts")).alias("avg_visit_ms"),
    )


# Longest delay from an impression to an action that still counts as its click.
CLICK_WINDOW_MS = 30 * 60 * 1000


def display_click_through(spark: SparkSession, tables_dir: str,
                          window_ms: int = CLICK_WINDOW_MS) -> DataFrame:
    """Share of impressions followed by an action on the same item by the same
    device within `window_ms`, per day (of the page's ts) and display type.

    Impressions and actions are merged per (device, item) in time order; a
    segmented scan numbers the actions, and each impression is joined to the
    one action that follows it (its ordinal plus one). No impression is paired
    with every action of its key, and no key has to fit in one task.
    """
    routed = reported_logs(spark, tables_dir)
    element = F.col("element")
    imps = routed.filter((F.col("route") == "display") & F.col("ts").isNotNull()).select(
        "mid", jsonv.get(element, "$.item").alias("item"), F.col("ts").alias("at"),
        jsonv.get(element, "$.display_type").alias("display_type"),
        F.lit(0).alias("kind"), "seq", "pos", "day",
    ).filter(F.col("item").isNotNull())
    actions = (routed.filter(F.col("route") == "page")
               .select("mid", "seq", F.posexplode(jsonv.get(_doc(), "$.actions", "array<variant>"))
                       .alias("pos", "a"))
               .select("mid", jsonv.get(F.col("a"), "$.item").alias("item"),
                       jsonv.integer_text(jsonv.get(F.col("a"), "$.ts")).alias("at"),
                       F.lit(None).cast("string").alias("display_type"), F.lit(1).alias("kind"),
                       "seq", F.col("pos").cast("int").alias("pos"),
                       F.lit(None).cast("string").alias("day"))
               .filter(F.col("item").isNotNull() & F.col("at").isNotNull()))
    events = imps.unionByName(actions).withColumn(
        "key", F.concat_ws("\u0000", F.col("mid"), F.col("item"))).withColumn(
        "is_action", F.col("kind") == 1)
    with scratch(spark, "item-events") as tables:
        numbered = neighbors_by_key(spark, tables.keep(events), "key", ["at", "kind", "seq", "pos"], carry=[],
                                    counted="is_action")
    acts = numbered.filter("is_action").select("key", F.col("number").alias("ordinal"),
                                               F.col("at").alias("action_at"))
    shown = numbered.filter(~F.col("is_action")).withColumn("ordinal", F.col("number") + 1)
    joined = shown.join(acts, ["key", "ordinal"], "left")
    clicked = F.coalesce(F.try_subtract("action_at", "at") <= window_ms, F.lit(False))
    return joined.groupBy("day", "display_type").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count(F.when(clicked, 1)).alias("clicked"),
    ).withColumn("click_rate", F.col("clicked") / F.col("impressions"))


def app_errors_by_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The errors that each app version reports, and what share of its devices
    they hit. A message text travels only with the first message of its task."""
    valid = checked_logs(spark, _messages(spark, tables_dir)).filter("valid")
    rows = valid.select("seq", "mid", "arrived_at", jsonv.get(_doc(), "$.common.vc").alias("version"), jsonv.get(_doc(), "$.err", "variant").alias("err"))
    code, text = jsonv.get(F.col("err"), "$.error_code"), jsonv.get(F.col("err"), "$.msg")
    errors = rows.filter(jsonv.is_object(F.col("err"))).select("seq", "mid", "arrived_at", "version", code.alias("error_code"), text.alias("text"))
    found = errors.groupBy("version", "error_code").agg(
        F.count("*").alias("errors"), F.count_distinct("mid").alias("devices"), F.min("arrived_at").alias("first_seen"),
        F.min_by("text", F.when(F.col("text").isNotNull(), F.col("seq"))).alias("example"))
    releases = rows.groupBy(F.col("version").alias("_version")).agg(F.count_distinct("mid").alias("version_devices"))
    return found.join(releases, F.col("version").eqNullSafe(F.col("_version"))).select(
        "version", "error_code", "errors", "devices", "version_devices", (F.col("devices") / F.col("version_devices")).alias("share"), "first_seen", "example")


# --- sinks as queries ----------------------------------------------------------------

def tap(spark: SparkSession, tables_dir: str, label: str = "app_log:") -> DataFrame:
    """Copy the log topic to a labelled text folder; returns the lines written."""
    m = _messages(spark, tables_dir)
    path = new_run_dir(spark, "tap")
    writers.tap(m, path, label)
    lines = m.filter(F.col("value").isNotNull()).select(
        "msg_id", F.concat(F.lit(label), F.col("value")).alias("line")
    )
    return lines


def write_topic(spark: SparkSession, tables_dir: str, topic: str = "ods_app_log_copy") -> DataFrame:
    """Publish the log topic's messages to another topic (a Parquet folder
    here), value unchanged and without a key, and read back what was written.
    Messages with a null value are not published."""
    m = _messages(spark, tables_dir)
    sink = f"{new_run_dir(spark, 'topics')}/{topic}"
    writers.write_topic(m, sink, batch="all")
    return spark.read.parquet(sink).select("msg_id", "value")


def first_visit_state_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair a batch of logs against the first-visit table of earlier runs,
    write the batch's repaired records, and upsert the table.

    The earlier runs are the messages up to the median msg_id; the batch is
    the rest. Running the merge twice with the same batch changes nothing,
    because a stored device keeps the claim at its stored first_seq.
    """
    from tidepool.plans.jobs import merge_first_visits
    m = _messages(spark, tables_dir)
    cut = m.select(F.percentile_approx("msg_id", 0.5, 10000)).first()[0]
    base = new_run_dir(spark, "first-visits")
    earlier = L.validate_logs(L.decode_logs(m.filter(F.col("msg_id") <= cut)))
    table = writers.VersionedTable(spark, f"{base}/table")
    table.write(L.first_visits(earlier))
    return merge_first_visits(spark, m.filter(F.col("msg_id") > cut), table, f"{base}/batch")


# --- result SQL (DuckDB) -------------------------------------------------------------
# Plain-SQL statements of what some of the queries above return, over the
# landed tables registered as views. Tests compare the queries with them.

CHECKED_LOGS_SQL = r"""
WITH m AS (
  SELECT msg_id, arrived_at, value,
         CASE WHEN regexp_matches(value, '^\s*\{') THEN try_cast(value AS JSON) END AS j
  FROM app_log_messages
), d AS (
  SELECT *,
    json_extract_string(j, '$.common.mid') AS mid,
    json_extract_string(j, '$.common.is_new') AS is_new,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.ts'), '-?[0-9]+')
         THEN try_cast(json_extract_string(j, '$.ts') AS BIGINT) END AS ts,
    coalesce(length(json_extract_string(j, '$.start')) > 0, false) AS is_start,
    coalesce(json_type(j, '$.page') <> 'NULL', false) AS has_page,
    json_type(j, '$.displays') AS dtype,
    coalesce(json_array_length(j, '$.displays'), 0) AS n_displays,
    coalesce(list_bool_and(list_transform(json_extract(j, '$.displays[*]'),
                                          lambda x: json_type(x) = 'OBJECT')), true) AS all_obj
  FROM m
), chk AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed_json'
         WHEN mid IS NULL THEN 'missing_mid'
         WHEN NOT is_start AND dtype IS NOT NULL AND dtype <> 'NULL'
              AND (dtype <> 'ARRAY' OR NOT all_obj) THEN 'bad_displays'
         WHEN NOT is_start AND dtype = 'ARRAY' AND n_displays > 0 AND NOT has_page
              THEN 'displays_without_page'
    END AS reason
  FROM d
), firsts AS (
  SELECT mid, min(msg_id) AS first_seq FROM chk
  WHERE reason IS NULL AND is_new = '1' GROUP BY mid
), rep AS (
  SELECT chk.*, coalesce(chk.reason IS NULL AND chk.is_new = '1' AND chk.msg_id <> f.first_seq, false) AS repaired,
         CAST(CAST(make_timestamp(chk.ts * 1000) AS DATE) AS VARCHAR) AS ts_day,
         CAST(CAST(timezone('UTC', chk.arrived_at) AS DATE) AS VARCHAR) AS arrival_day
  FROM chk LEFT JOIN firsts f USING (mid)
)
"""

VALIDATE_LOGS_SQL = CHECKED_LOGS_SQL + """
SELECT msg_id AS seq, reason IS NULL AS valid, reason FROM chk
"""

REPAIR_NEW_FLAG_SQL = CHECKED_LOGS_SQL + """
SELECT msg_id AS seq, mid, CASE WHEN repaired THEN '0' ELSE is_new END AS is_new, repaired
FROM rep WHERE reason IS NULL
"""

FIRST_VISITS_SQL = CHECKED_LOGS_SQL + """
SELECT f.mid, f.first_seq, CAST(CAST(make_timestamp(c.ts * 1000) AS DATE) AS VARCHAR) AS first_visit_date
FROM firsts f JOIN chk c ON c.msg_id = f.first_seq
"""

NEW_VISITORS_DAILY_SQL = CHECKED_LOGS_SQL + """
SELECT CAST(CAST(make_timestamp(c.ts * 1000) AS DATE) AS VARCHAR) AS first_visit_date, count(*) AS devices
FROM firsts f JOIN chk c ON c.msg_id = f.first_seq GROUP BY 1
"""

DAILY_LOG_COUNTS_SQL = CHECKED_LOGS_SQL + """
SELECT ts_day AS day,
       count(*) FILTER (WHERE is_start) AS launches,
       count(*) FILTER (WHERE NOT is_start) AS page_views,
       coalesce(sum(n_displays) FILTER (WHERE NOT is_start), 0) AS impressions,
       count(*) FILTER (WHERE is_new = '1' AND NOT repaired) AS new_visitors
FROM rep WHERE reason IS NULL GROUP BY ts_day
"""

FLAG_REPAIR_AUDIT_SQL = CHECKED_LOGS_SQL + """
SELECT arrival_day AS day, count(*) AS claims,
       count(*) FILTER (WHERE NOT repaired) AS kept,
       count(*) FILTER (WHERE repaired) AS rewritten,
       count(DISTINCT mid) FILTER (WHERE repaired) AS devices
FROM rep WHERE reason IS NULL AND is_new = '1' GROUP BY arrival_day
"""

REJECTED_LOGS_BY_REASON_SQL = CHECKED_LOGS_SQL + """
SELECT arrival_day AS day, reason, count(*) AS messages, min(msg_id) AS example_seq
FROM rep WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LATE_LOG_REPORT_SQL = CHECKED_LOGS_SQL + """
SELECT arrival_day AS day, count(*) AS records,
       count(*) FILTER (WHERE (epoch_us(arrived_at) // 1000) - ts > 3600000) AS late,
       count(*) FILTER (WHERE (epoch_us(arrived_at) // 1000) - ts < 0) AS ahead,
       max((epoch_us(arrived_at) // 1000) - ts) AS max_delay_ms
FROM rep WHERE reason IS NULL AND ts IS NOT NULL GROUP BY 1
"""

TOP_DEVICES_DAILY_SQL = CHECKED_LOGS_SQL + """
SELECT day, rank, mid, messages FROM (
  SELECT arrival_day AS day, mid, count(*) AS messages,
         CAST(row_number() OVER (PARTITION BY arrival_day ORDER BY count(*) DESC, mid ASC) AS INTEGER) AS rank
  FROM rep WHERE reason IS NULL GROUP BY arrival_day, mid
) WHERE rank <= 10
"""

PAGE_VIEW_COUNTS_SQL = CHECKED_LOGS_SQL + """
SELECT ts_day AS day, json_extract_string(j, '$.page.page_id') AS page_id,
       count(*) AS views, count(DISTINCT mid) AS devices
FROM rep WHERE reason IS NULL AND NOT is_start GROUP BY 1, 2
"""

PAGE_TRANSITIONS_DAILY_SQL = CHECKED_LOGS_SQL + """
SELECT ts_day AS day, json_extract_string(j, '$.page.last_page_id') AS from_page,
       json_extract_string(j, '$.page.page_id') AS to_page, count(*) AS moves
FROM rep WHERE reason IS NULL AND NOT is_start GROUP BY 1, 2, 3
"""

DEDUPE_LOG_MESSAGES_SQL = """
SELECT min(msg_id) AS msg_id, value, arg_min(arrived_at, msg_id) AS arrived_at, count(*) AS copies
FROM app_log_messages GROUP BY value
"""

LOG_SESSIONS_DAILY_SQL = CHECKED_LOGS_SQL + """
, pages AS (SELECT mid, ts, msg_id FROM rep WHERE reason IS NULL AND NOT is_start AND ts IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new_visit
  FROM pages WINDOW w AS (PARTITION BY mid ORDER BY ts, msg_id)
), s AS (
  SELECT *, sum(new_visit) OVER (PARTITION BY mid ORDER BY ts, msg_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM g
), v AS (
  SELECT mid, visit, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS pages FROM s GROUP BY mid, visit
)
SELECT CAST(CAST(make_timestamp(start_ts * 1000) AS DATE) AS VARCHAR) AS day, count(*) AS visits,
       sum(pages) AS page_views, avg(pages) AS avg_pages, avg(end_ts - start_ts) AS avg_visit_ms
FROM v GROUP BY 1
"""

DISPLAY_CLICK_THROUGH_SQL = CHECKED_LOGS_SQL + """
, pages AS (SELECT * FROM rep WHERE reason IS NULL AND NOT is_start),
imps AS (
  SELECT mid, ts AS at, ts_day AS day, json_extract_string(e, '$.item') AS item,
         json_extract_string(e, '$.display_type') AS display_type
  FROM (SELECT mid, ts, ts_day, unnest(json_extract(j, '$.displays[*]')) AS e FROM pages WHERE ts IS NOT NULL)
  WHERE json_extract_string(e, '$.item') IS NOT NULL
), acts AS (
  SELECT mid, json_extract_string(a, '$.item') AS item,
         CASE WHEN regexp_full_match(json_extract_string(a, '$.ts'), '-?[0-9]+')
              THEN try_cast(json_extract_string(a, '$.ts') AS BIGINT) END AS at
  FROM (SELECT mid, unnest(json_extract(j, '$.actions[*]')) AS a FROM pages
        WHERE json_type(j, '$.actions') = 'ARRAY')
)
SELECT day, display_type, count(*) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS click_rate
FROM (
  SELECT i.*, coalesce((
    SELECT min(a.at) FROM acts a
    WHERE a.mid = i.mid AND a.item = i.item AND a.at IS NOT NULL AND a.at >= i.at
  ) - i.at <= 1800000, false) AS clicked
  FROM imps i
) GROUP BY 1, 2
"""

READ_LOG_TOPIC_SQL = """
SELECT msg_id AS seq, value, arrived_at, kafka_partition FROM app_log_messages
"""

DECODE_LOGS_SQL = CHECKED_LOGS_SQL + """
SELECT msg_id AS seq, CASE WHEN j IS NOT NULL THEN value END AS record, mid, is_new, ts FROM d
"""

TAP_SQL = """
SELECT msg_id, 'app_log:' || value AS line FROM app_log_messages WHERE value IS NOT NULL
"""

WRITE_TOPIC_SQL = """
SELECT msg_id, value FROM app_log_messages WHERE value IS NOT NULL
"""

LOG_COMMON_COLUMNS_SQL = CHECKED_LOGS_SQL + """
SELECT msg_id AS seq, mid,
       json_extract_string(j, '$.common.uid') AS uid, json_extract_string(j, '$.common.ar') AS ar,
       json_extract_string(j, '$.common.ba') AS ba, json_extract_string(j, '$.common.ch') AS ch,
       json_extract_string(j, '$.common.md') AS md, json_extract_string(j, '$.common.os') AS os,
       json_extract_string(j, '$.common.vc') AS vc,
       CASE WHEN repaired THEN '0' ELSE is_new END AS is_new,
       CASE WHEN is_start THEN 'start' ELSE 'page' END AS kind,
       json_extract_string(j, '$.page.page_id') AS page_id, ts,
       make_timestamp(ts * 1000) AS event_time
FROM rep WHERE reason IS NULL
"""

DISPLAY_COUNTS_BY_ITEM_SQL = CHECKED_LOGS_SQL + """
SELECT ts_day AS day, json_extract_string(j, '$.page.page_id') AS page_id,
       json_extract_string(e, '$.item') AS item, count(*) AS impressions
FROM (SELECT *, unnest(json_extract(j, '$.displays[*]')) AS e FROM rep
      WHERE reason IS NULL AND NOT is_start)
GROUP BY 1, 2, 3
"""

LAUNCH_ENTRIES_DAILY_SQL = CHECKED_LOGS_SQL + """
SELECT ts_day AS day, json_extract_string(j, '$.start.entry') AS entry, count(*) AS launches,
       avg(CASE WHEN json_type(j, '$.start.loading_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(j, '$.start.loading_time') AS DOUBLE) END) AS avg_loading_ms
FROM rep WHERE reason IS NULL AND is_start GROUP BY 1, 2
"""

DEVICE_DAILY_ACTIVITY_SQL = CHECKED_LOGS_SQL + """
, act AS (
  SELECT mid, ts_day AS day,
         count(*) FILTER (WHERE is_start) AS launches,
         count(*) FILTER (WHERE NOT is_start) AS page_views,
         coalesce(sum(n_displays) FILTER (WHERE NOT is_start), 0) AS impressions
  FROM rep WHERE reason IS NULL GROUP BY 1, 2
), fv AS (
  SELECT f.mid, CAST(CAST(make_timestamp(c.ts * 1000) AS DATE) AS VARCHAR) AS first_visit_date
  FROM firsts f JOIN chk c ON c.msg_id = f.first_seq
)
SELECT act.mid, act.day, launches, page_views, impressions,
       coalesce(act.day = fv.first_visit_date, false) AS first_visit
FROM act LEFT JOIN fv USING (mid)
"""

VISITOR_RETENTION_SQL = CHECKED_LOGS_SQL + """
, fv AS (
  SELECT f.mid, CAST(make_timestamp(c.ts * 1000) AS DATE) AS first_day FROM firsts f JOIN chk c ON c.msg_id = f.first_seq WHERE c.ts IS NOT NULL
)
SELECT CAST(fv.first_day AS VARCHAR) AS first_visit_date, CAST(CAST(r.ts_day AS DATE) - fv.first_day AS INTEGER) AS days_after,
       (SELECT count(*) FROM fv x WHERE x.first_day = fv.first_day) AS cohort_devices, count(DISTINCT r.mid) AS active_devices
FROM fv JOIN rep r ON r.mid = fv.mid AND r.reason IS NULL AND CAST(r.ts_day AS DATE) >= fv.first_day GROUP BY fv.first_day, days_after
"""

APP_ERRORS_BY_RELEASE_SQL = CHECKED_LOGS_SQL + """
, v AS (
  SELECT msg_id, mid, arrived_at, json_extract_string(j, '$.common.vc') AS version, json_type(j, '$.err') = 'OBJECT' AS is_error,
         json_extract_string(j, '$.err.error_code') AS error_code, json_extract_string(j, '$.err.msg') AS text
  FROM chk WHERE reason IS NULL
), releases AS (SELECT version, count(DISTINCT mid) AS version_devices FROM v GROUP BY version)
SELECT e.version, e.error_code, count(*) AS errors, count(DISTINCT e.mid) AS devices, any_value(r.version_devices) AS version_devices,
       count(DISTINCT e.mid) / any_value(r.version_devices) AS share, min(e.arrived_at) AS first_seen,
       arg_min(e.text, e.msg_id) FILTER (WHERE e.text IS NOT NULL) AS example
FROM v e JOIN releases r ON e.version IS NOT DISTINCT FROM r.version
WHERE e.is_error GROUP BY e.version, e.error_code
"""
