"""Change reading and normalisation against a plain-Python version."""

import json
import re

import pyarrow.parquet as pq
import pytest

from tests.helpers import json_value, rows_of
from tidepool.plans import changes

NAMES = {"r": "read", "c": "create", "u": "update", "d": "delete"}


def python_changes(rows):
    out = []
    for seq, topic, value in rows:
        if value is None or not re.match(r"^\s*\{", value):
            continue
        try:
            raw = json.loads(value)
        except ValueError:
            continue
        if not isinstance(raw, dict):
            continue
        ev = raw["payload"] if raw.get("payload") is not None else raw
        if not isinstance(ev, dict) or ev.get("op") not in NAMES:
            continue
        parts = topic.split(".")
        db = parts[1] if len(parts) > 1 else None
        table = parts[2] if len(parts) > 2 else None
        data = ev.get("before") if ev["op"] == "d" else ev.get("after")
        data = None if data is None else json.dumps({k: v for k, v in data.items() if v is not None})
        out.append((seq, NAMES[ev["op"]], json_value(data), db, table))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/binlog_messages.parquet", columns=["msg_id", "topic", "value"])
    rows = zip(*(t.column(c).to_pylist() for c in ("msg_id", "topic", "value")))
    want = python_changes(rows)
    got = rows_of(changes.normalize_changes(spark, folder), json_cols=("data",))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_changes_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/binlog_messages.parquet", columns=["msg_id", "topic", "value"])
    want = []
    for seq, topic, value in zip(*(t.column(c).to_pylist() for c in ("msg_id", "topic", "value"))):
        if value is None or not re.match(r"^\s*\{", value):
            continue
        try:
            raw = json.loads(value)
        except ValueError:
            continue
        if not isinstance(raw, dict):
            continue
        ev = raw["payload"] if raw.get("payload") is not None else raw
        if not isinstance(ev, dict) or ev.get("op") not in NAMES:
            continue
        src = ev.get("source") or {}

        def img(x):
            return None if x is None else json_value(json.dumps(x))

        want.append((seq, topic, ev["op"], img(ev.get("before")), img(ev.get("after")),
                     src.get("file"), src.get("pos"), src.get("row")))
    got = rows_of(changes.read_changes(spark, folder), json_cols=("before", "after"))
    assert got == sorted(want, key=repr)


def _as_id(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*-?\d+\s*", v):
        return int(v)
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_user_info_history_matches_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/binlog_messages.parquet", columns=["msg_id", "topic", "value"])
    first_copy = {}
    for seq, topic, value in zip(*(t.column(c).to_pylist() for c in ("msg_id", "topic", "value"))):
        if topic != "dbz1.shopdb.user_info" or value is None or not re.match(r"^\s*\{", value):
            continue
        try:
            raw = json.loads(value)
        except ValueError:
            continue
        if not isinstance(raw, dict):
            continue
        ev = raw["payload"] if raw.get("payload") is not None else raw
        if not isinstance(ev, dict) or ev.get("op") not in NAMES:
            continue
        src = ev.get("source") or {}
        key = (src.get("file"), src.get("pos"), src.get("row"))
        if key not in first_copy or seq < first_copy[key][0]:
            first_copy[key] = (seq, ev)
    rows = []  # (id, order, kind, ts)
    snap = pq.read_table(f"{folder}/user_info_snapshot.parquet", columns=["id"]).column("id").to_pylist()
    rows += [(i, ("", -1, -1, 0), "+I", None) for i in snap if i is not None]
    for (file, pos, row), (seq, ev) in first_copy.items():
        ts, op = (ev.get("source") or {}).get("ts_ms"), ev["op"]
        before, after = ev.get("before") or {}, ev.get("after") or {}
        if op in "rc":
            parts = [("+I", 0, after)]
        elif op == "u":
            parts = [("-U", 0, before), ("+U", 1, after)]
        else:
            parts = [("-D", 0, before)]
        for kind, p, img in parts:
            i = _as_id(img.get("id"))
            if i is not None:
                rows.append((i, (file, pos, row, p), kind, ts))
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    want = []
    for i, rs in by_id.items():
        rs.sort(key=lambda r: r[1])
        version = 0
        for n, (_, _, kind, ts) in enumerate(rs):
            if kind in ("+I", "+U"):
                version += 1
                nxt = rs[n + 1][3] if n + 1 < len(rs) else None
                want.append((i, version, ts, nxt))
    got = rows_of(changes.user_info_history(spark, folder).select("id", "version", "valid_from_ms", "valid_to_ms"))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changelog_rows_match_python(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    t = pq.read_table(f"{folder}/binlog_messages.parquet", columns=["msg_id", "topic", "value"])
    ops = {}
    for seq, topic, value in zip(*(t.column(c).to_pylist() for c in ("msg_id", "topic", "value"))):
        if topic != "dbz1.shopdb.user_info" or value is None or not re.match(r"^\s*\{", value):
            continue
        try:
            raw = json.loads(value)
        except ValueError:
            continue
        if not isinstance(raw, dict):
            continue
        ev = raw["payload"] if raw.get("payload") is not None else raw
        if isinstance(ev, dict) and ev.get("op") in NAMES:
            src = ev.get("source") or {}
            ops.setdefault((src.get("file"), src.get("pos"), src.get("row")), ev["op"])
    kinds = {"r": ["+I"], "c": ["+I"], "u": ["-U", "+U"], "d": ["-D"]}
    want = sorted(((f, p, r, i, k) for (f, p, r), op in ops.items() for i, k in enumerate(kinds[op])),
                  key=repr)
    got = rows_of(changes.changelog(spark, folder).select("file", "pos_in_log", "row", "pos", "row_kind"))
    assert got == want
