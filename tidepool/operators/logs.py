"""Behaviour-log operators: decode, validate, repair the new-visitor flag, route.

A log record is a JSON object with ``common`` (device ``mid``, ``is_new`` ...),
``ts`` (epoch ms), and either ``start`` (an app launch) or ``page`` with
optional ``displays`` (impressions). All functions take and return DataFrames
and work on batch and streaming input alike, except where noted.

Design for scale:

* The record is parsed once into a VARIANT by a one-element ``explode``; the
  optimizer does not copy a generator's output into pushed-down filters, so
  every later field access reads the variant instead of parsing text again.
* The repair never sorts a device's rows. The first claim per device is a
  partially aggregated ``min``; only claim rows are shuffled to meet it, by their
  own positions, so a device's claims spread over all tasks.
* Routing to launch, page, impression and reject rows is a single
  ``explode`` of a per-row array, one pass with no union of filtered copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import jsonv
from tidepool.functions.timefn import day_of_ms, day_of_ts, timestamp_of_ms

# Rejection reasons, in the order they are tested.
REASONS = ("malformed_json", "missing_mid", "bad_displays", "displays_without_page")

# Output routes of the split, one folder each.
ROUTES = ("rejected", "start", "page", "display")


def _rec():
    """The parsed record (a variant column)."""
    return F.col("doc")


def decode_logs(messages: DataFrame, seq_col: str = "msg_id") -> DataFrame:
    """Parse log messages; keeps every input column, renames `seq_col` to seq.

    Adds: doc (variant of the record object, null when the text is null,
    invalid or not an object), mid, is_new (text, a number 1 reads as "1"), ts (bigint
    when the text of ``ts`` is an integer), and the routing facts used by
    :func:`validate_logs`.
    """
    cols = [F.col(c) for c in messages.columns if c not in (seq_col, "value")]
    parsed = messages.select(
        F.col(seq_col).alias("seq"),
        "value",
        *cols,
        F.explode(F.array(jsonv.parse_object(F.col("value")))).alias("doc"),
    )
    displays = jsonv.get(_rec(), "$.displays", "array<variant>")
    start_text = jsonv.get(_rec(), "$.start")
    return parsed.select(
        "*",
        jsonv.get(_rec(), "$.common.mid").alias("mid"),
        jsonv.get(_rec(), "$.common.is_new").alias("is_new"),
        jsonv.integer_text(jsonv.get(_rec(), "$.ts")).alias("ts"),
        F.coalesce(F.length(start_text) > 0, F.lit(False)).alias("is_start"),
        jsonv.present(_rec(), "$.page").alias("has_page"),
        jsonv.present(_rec(), "$.displays").alias("has_displays"),
        displays.alias("displays"),
        jsonv.get(_rec(), "$.page.page_id").alias("page_id"),
    )


def reject_reason(df: DataFrame) -> Column:
    """First failing check of a decoded row, or null for a valid row."""
    displays = F.col("displays")
    all_objects = F.forall(displays, jsonv.is_object)
    not_start = ~F.col("is_start")
    return (
        F.when(_rec().isNull(), F.lit(REASONS[0]))
        .when(F.col("mid").isNull(), F.lit(REASONS[1]))
        .when(not_start & F.col("has_displays")
              & (displays.isNull() | ~F.coalesce(all_objects, F.lit(False))), F.lit(REASONS[2]))
        .when(not_start & F.coalesce(F.size(displays) > 0, F.lit(False))
              & ~F.col("has_page"), F.lit(REASONS[3]))
    )


def validate_logs(decoded: DataFrame, on_error: str = "keep") -> DataFrame:
    """Add ``reason`` (null when valid) and ``valid``.

    ``on_error="fail"`` raises on the first reject instead, the behaviour of a
    job that cannot process a record.
    """
    reason = reject_reason(decoded)
    if on_error == "fail":
        reason = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("rejected log message "), F.col("seq").cast("string"),
                                   F.lit(": "), reason)),
        ).cast("string")
    out = decoded.withColumn("reason", reason)
    return out.withColumn("valid", F.col("reason").isNull())


def is_claim() -> Column:
    """A valid record whose flag reads "1" claims a new visitor."""
    return F.col("valid") & F.coalesce(F.col("is_new") == "1", F.lit(False))


def first_claims(checked: DataFrame) -> DataFrame:
    """One row per device with a claim: first_seq and the ts of that claim.

    ``min``/``min_by`` aggregate partially before the shuffle, so a device
    with a third of all rows still sends one row per map task.
    """
    claims = checked.filter(is_claim())
    return claims.groupBy("mid").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", "seq").alias("first_ts"),
    )


def repair_new_flag(checked: DataFrame, known: DataFrame | None = None, first: DataFrame | None = None,
                    few: bool = False) -> DataFrame:
    """Keep each device's first claim and rewrite its later claims to "0".

    `checked` is the output of :func:`validate_logs`; rejects pass through
    untouched and set no state. `known` optionally holds devices claimed in
    earlier runs (mid, first_seq); a device in it keeps only the claim at
    its first_seq, if that claim is in this input. `first` is a stored result of
    :func:`first_claims`, which is computed here without it. With `few` the
    devices are few enough to be sent to all tasks, and the log is read once.
    Otherwise claims are shuffled to meet the first ones, and other rows are
    read apart from them, so that these need no shuffle.

    Adds ``repaired`` (true where a claim was rewritten) and replaces
    ``is_new`` with the flag after repair.
    """
    first = (first_claims(checked) if first is None else first).select("mid", "first_seq")
    if known is not None:
        first = (first.unionByName(known.select("mid", "first_seq"))
                      .groupBy("mid").agg(F.min("first_seq").alias("first_seq")))
    # a first_seq belongs to one claim, so no device's claims gather in one task
    kept = first.select(F.col("mid").alias("_mid"), "first_seq")
    if few:
        met = checked.join(F.broadcast(kept), is_claim() & (F.col("seq") == F.col("first_seq")) & (F.col("mid") == F.col("_mid")), "left")
        out = met.withColumn("repaired", is_claim() & F.col("first_seq").isNull()).drop("first_seq", "_mid")
        return out.withColumn("is_new", F.when(F.col("repaired"), F.lit("0")).otherwise(F.col("is_new")))
    claims = checked.filter(is_claim()).join(kept, (F.col("seq") == F.col("first_seq")) & (F.col("mid") == F.col("_mid")), "left")
    claims = claims.withColumn("repaired", F.col("first_seq").isNull()).drop("first_seq", "_mid")
    others = checked.filter(~is_claim()).withColumn("repaired", F.lit(False))
    out = others.unionByName(claims)
    return out.withColumn("is_new", F.when(F.col("repaired"), F.lit("0")).otherwise(F.col("is_new")))


def record_text() -> Column:
    """JSON text of the repaired record: the message text itself unless the
    claim was rewritten, then the record with ``common.is_new`` set to "0"."""
    return F.when(
        F.col("repaired"), jsonv.set_nested_text(_rec(), "common", "is_new", F.lit("0"))
    ).otherwise(F.col("value"))


def display_text(element: Column) -> Column:
    """An impression with the parent's page id written into it (as text), or
    with its own page_id removed when the parent has none."""
    return jsonv.put_text(element, "page_id", F.col("page_id"))


def route_rows(repaired: DataFrame, with_record: bool = True) -> DataFrame:
    """One row per output record: route, pos, reason, record (JSON text).

    rejected: one row, record null; start: the record; page: the record, its
    displays unchanged, followed by one display row per impression (pos is
    the index in displays) whose ``element`` is the impression as parsed.
    Launches yield no impressions. Keeps the other input columns.

    ``with_record=False`` leaves ``record`` null: reports that only count
    rows then skip building JSON text for every record and impression.
    """
    rows_t = "struct<route:string,pos:int,reason:string,record:string,element:variant>"

    def row(route: str, pos: Column, reason: Column, record: Column,
            element: Column | None = None) -> Column:
        return F.struct(
            F.lit(route).alias("route"),
            pos.cast("int").alias("pos"),
            reason.cast("string").alias("reason"),
            record.cast("string").alias("record"),
            (element if element is not None else F.lit(None)).cast("variant").alias("element"),
        )

    def text(c: Column) -> Column:
        return c if with_record else F.lit(None)

    impressions = F.transform(
        F.coalesce(F.col("displays"), F.array().cast("array<variant>")),
        lambda e, i: row("display", i, F.lit(None), text(display_text(e)), e),
    )
    page = F.concat(F.array(row("page", F.lit(0), F.lit(None), text(record_text()))), impressions)
    rows = (
        F.when(~F.col("valid"), F.array(row("rejected", F.lit(0), F.col("reason"), F.lit(None))))
        .when(F.col("is_start"), F.array(row("start", F.lit(0), F.lit(None), text(record_text()))))
        .otherwise(page)
    ).cast(f"array<{rows_t}>")
    keep = [c for c in repaired.columns if c not in ("displays",)]
    return repaired.select(*keep, F.explode(rows).alias("out")).select(
        *[c for c in keep if c not in ("reason",)], "out.*"
    )


def visit_date(ts: Column, tz: str = "UTC") -> Column:
    """The date of epoch milliseconds in time zone `tz`."""
    return day_of_ms(ts) if tz.upper() == "UTC" else day_of_ts(timestamp_of_ms(ts), tz)


def dated(first: DataFrame, tz: str = "UTC") -> DataFrame:
    """First claims (see :func:`first_claims`) with their date in time zone `tz`;
    null when the claim's ts is null, since later claims do not supply a date."""
    return first.select("mid", "first_seq", visit_date(F.col("first_ts"), tz).alias("first_visit_date"))


def first_visits(checked: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per claiming device: first_seq and the date of that claim."""
    return dated(first_claims(checked), tz)
