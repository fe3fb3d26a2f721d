"""Typing of change images by declared columns.

The change events below are made up for the test; each image value pins one
casting rule.
"""

import datetime as dt
import json

from tidepool.operators import changes as C

COLUMNS = [("id", "bigint"), ("name", "string"), ("birthday", "date"),
           ("create_time", "timestamp"), ("amount", "decimal(10,2)"), ("level", "int")]


def _messages(spark, images):
    rows = []
    for i, after in enumerate(images, start=1):
        event = {"op": "c", "before": None, "after": after,
                 "source": {"file": "bin.000001", "pos": i, "row": 0, "ts_ms": 1_700_000_000_000}}
        value = json.dumps({"schema": {}, "payload": event}) if i % 2 else json.dumps(event)
        rows.append((i, "srv.db.t", '{"id":%d}' % i, value, dt.datetime(2026, 3, 2)))
    return spark.createDataFrame(rows, "msg_id long, topic string, msg_key string, value string, arrived_at timestamp")


IMAGES = [
    {"id": 1, "name": "a", "birthday": 0, "create_time": 0, "amount": "12.50", "level": 3},
    {"id": "2", "name": 5, "birthday": "19000", "create_time": "1700000000000", "amount": 7, "level": "4"},
    {"id": "x3", "name": {"k": 1}, "birthday": "soon", "create_time": True, "amount": "12,5", "level": []},
    {"ID": 4, "Name": "case differs", "birthday": None},
]


def test_typed_values(spark):
    typed = C.typed_changes(C.read_changes(_messages(spark, IMAGES)), "db.t", COLUMNS)
    rows = {r.seq: r.after_row for r in typed.collect()}
    assert rows[1].id == 1 and rows[1].name == "a" and str(rows[1].birthday) == "1970-01-01"
    assert rows[1].create_time.replace(tzinfo=None) == dt.datetime(1970, 1, 1)
    assert str(rows[1].amount) == "12.50" and rows[1].level == 3
    assert rows[2].id == 2 and rows[2].name == "5" and str(rows[2].birthday) == "2022-01-08"
    assert rows[2].create_time is not None and str(rows[2].amount) == "7.00" and rows[2].level == 4
    assert rows[3].id is None and rows[3].name is None and rows[3].birthday is None
    assert rows[3].create_time is None and rows[3].amount is None and rows[3].level is None
    assert rows[4].id is None and rows[4].name is None


def test_cast_failures_report_lost_values_only(spark):
    cat = spark.createDataFrame([("db.t", n, t) for n, t in COLUMNS],
                                "table_name string, column_name string, data_type string")
    lost = C.cast_failures(C.read_changes(_messages(spark, IMAGES)), cat, [t for _, t in COLUMNS])
    got = sorted((r.seq, r.image, r.column_name, json.loads(r.raw_value)) for r in lost.collect())
    assert got == [
        (3, "after", "amount", "12,5"),
        (3, "after", "birthday", "soon"),
        (3, "after", "create_time", True),
        (3, "after", "id", "x3"),
        (3, "after", "level", []),
        (3, "after", "name", {"k": 1}),
    ]
