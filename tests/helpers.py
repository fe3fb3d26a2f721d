"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

from tidepool.session import read_table


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def json_value(text):
    """JSON text as a comparable value: key order, spacing and null members
    do not matter."""
    if text is None:
        return None

    def strip(o):
        if isinstance(o, dict):
            return {k: strip(x) for k, x in o.items() if x is not None}
        if isinstance(o, list):
            return [strip(x) for x in o]
        return o

    return json.dumps(strip(json.loads(text)), sort_keys=True)


def rows_of(df, json_cols=()):
    out = []
    cols = df.columns
    for r in df.collect():
        row = []
        for c in cols:
            v = r[c]
            row.append(json_value(v) if c in json_cols else _norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def duck_rows(sql: str, data_dir: str, tables: list[str], columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql})").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in res), key=repr)


def changes_once(spark, folder, table):
    """Each change of a table once, in binlog order: (position, op, before, after, ts_ms, msg_id)."""
    found = {}
    for r in read_table(spark, folder, "binlog_messages").orderBy("msg_id").collect():
        if ".".join(r["topic"].split(".")[1:3]) != table or r["value"] is None:
            continue
        try:
            e = json.loads(r["value"])
        except ValueError:
            continue
        e = (e.get("payload") or e) if isinstance(e, dict) else {}
        if isinstance(e, dict) and e.get("op") in ("r", "c", "u", "d"):
            s = e.get("source") or {}
            found.setdefault((r["topic"], s.get("file") or "", s.get("pos") or 0, s.get("row") or 0), (e["op"], e.get("before"), e.get("after"), s.get("ts_ms"), r["msg_id"]))
    return [(k[1:], *v) for k, v in sorted(found.items(), key=lambda x: x[0][1:])]


def forget_last_commit(checkpoint):
    """Leave a checkpoint as a stop right after the last batch does: the batch
    is written but not noted as done, so the next run repeats it."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
