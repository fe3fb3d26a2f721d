"""The log split against a plain-Python version of the same rules, one
message at a time in arrival order, on whole tables."""

import json
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import json_value, rows_of
from tidepool.plans import logs

OBJECT_START = re.compile(r"^\s*\{")


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def _parse(value):
    if value is None or not OBJECT_START.match(value):
        return None
    try:
        obj = json.loads(value)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def python_split(messages):
    first = {}
    out = []
    for msg_id, value in sorted(messages, key=lambda m: m[0]):
        rec = _parse(value)
        common = rec.get("common") if rec else None
        mid = _text(common.get("mid")) if isinstance(common, dict) else None
        is_start = rec is not None and len(_text(rec.get("start")) or "") > 0
        displays = rec.get("displays") if rec else None
        page = rec.get("page") if rec else None
        if rec is None:
            reason = "malformed_json"
        elif mid is None:
            reason = "missing_mid"
        elif not is_start and displays is not None and not (
                isinstance(displays, list) and all(isinstance(e, dict) for e in displays)):
            reason = "bad_displays"
        elif not is_start and isinstance(displays, list) and displays and page is None:
            reason = "displays_without_page"
        else:
            reason = None
        if reason:
            out.append((msg_id, "rejected", 0, reason, None))
            continue
        if _text(common.get("is_new")) == "1":
            if mid in first:
                common["is_new"] = "0"
                value = json.dumps(rec)
            else:
                first[mid] = msg_id
        if is_start:
            out.append((msg_id, "start", 0, None, value))
            continue
        out.append((msg_id, "page", 0, None, value))
        page_id = _text(page.get("page_id")) if isinstance(page, dict) else None
        for i, e in enumerate(displays or []):
            e = {k: v for k, v in e.items() if k != "page_id"}
            if page_id is not None:
                e["page_id"] = page_id
            out.append((msg_id, "display", i, None, json.dumps(e)))
    return sorted(((a, b, c, d, json_value(e)) for a, b, c, d, e in out), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/app_log_messages.parquet", columns=["msg_id", "value"])
    want = python_split(list(zip(t.column("msg_id").to_pylist(), t.column("value").to_pylist())))
    got = rows_of(logs.app_log_split_job(spark, folder), json_cols=("record",))
    assert got == want


def test_route_queries_are_slices_of_the_split(spark, data_dir):
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.01"
    split = logs.app_log_split_job(spark, folder)
    by_route = {r: split.filter(F.col("route") == r) for r in ("start", "page", "display")}
    rec = ("record",)
    assert rows_of(logs.start_logs(spark, folder), json_cols=rec) == rows_of(
        by_route["start"].select(F.col("msg_id").alias("seq"), "record"), json_cols=rec)
    assert rows_of(logs.page_logs(spark, folder), json_cols=rec) == rows_of(
        by_route["page"].select(F.col("msg_id").alias("seq"), "record"), json_cols=rec)
    assert rows_of(logs.display_logs(spark, folder), json_cols=rec) == rows_of(
        by_route["display"].select(F.col("msg_id").alias("seq"), "pos", "record"), json_cols=rec)
    valid = split.filter(F.col("route").isin("start", "page"))
    assert rows_of(logs.encode_records(spark, folder), json_cols=("value",)) == rows_of(
        valid.select(F.col("msg_id").alias("seq"), F.col("record").alias("value")), json_cols=("value",))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_explode_displays_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/app_log_messages.parquet", columns=["msg_id", "value"])
    want = []
    for msg_id, value in zip(t.column("msg_id").to_pylist(), t.column("value").to_pylist()):
        rec = _parse(value)
        common = rec.get("common") if rec else None
        mid = _text(common.get("mid")) if isinstance(common, dict) else None
        if rec is None or mid is None or len(_text(rec.get("start")) or "") > 0:
            continue
        displays, page = rec.get("displays"), rec.get("page")
        if displays is None:
            continue
        if not (isinstance(displays, list) and all(isinstance(e, dict) for e in displays)):
            continue
        if displays and page is None:
            continue
        page_id = _text(page.get("page_id")) if isinstance(page, dict) else None
        want += [(msg_id, i, json_value(json.dumps(e)), page_id) for i, e in enumerate(displays)]
    got = rows_of(logs.explode_displays(spark, folder), json_cols=("display",))
    assert got == sorted(want, key=repr)
