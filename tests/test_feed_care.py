"""Lost changes and erasure against plain-Python versions over the messages."""

import json
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import changes_once, json_value, rows_of
from tidepool.operators.erasure import purge_messages
from tidepool.plans import changes, feed_care
from tidepool.plans.feed_care import USER_DATA
from tidepool.session import read_table

MESSAGES = "msg_id long, topic string, msg_key string, value string"


def typed(image, column, data_type):
    v = image.get(column)
    if v is None or isinstance(v, (dict, list)):
        return None
    if data_type == "string":
        return v if isinstance(v, str) else json.dumps(v)
    try:
        return Decimal(str(v)) if data_type.startswith("decimal") else int(v)
    except (ValueError, ArithmeticError):
        return None


def lost(spark, folder):
    columns = defaultdict(dict)
    keys = {}
    for r in read_table(spark, folder, "table_columns").collect():
        columns[r["table_name"]][r["column_name"]] = r["data_type"].lower()
        if r["is_key"]:
            keys[r["table_name"]] = r["column_name"]
    for table, declared in columns.items():
        left, key = {}, keys[table]
        for _, op, before, after, _, seq in changes_once(spark, folder, table):
            old, new = (x and typed(x, key, declared[key]) for x in (before, after))
            if op in "ud" and old is not None and left.get(old, (0, None))[1]:
                earlier, image = left[old]
                for c, t in declared.items():
                    if typed(image, c, t) != typed(before, c, t):
                        yield seq, earlier, table, old, c
            for k in {old, new} - {None}:
                left[k] = (seq, after if k == new else None)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lost_changes(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    found = rows_of(feed_care.lost_changes_report(spark, folder))
    assert found and found == sorted(lost(spark, folder), key=repr)


def test_lost_change_behind_a_moved_key(spark, data_dir, scratch):
    # made up: id 1 becomes 2, then 2 changes from a name that it never had; 1 is deleted again without a trace
    steps = [("c", None, {"id": 1, "name": "a"}), ("u", {"id": 1, "name": "a"}, {"id": 2, "name": "a"}), ("u", {"id": "2", "name": "b"}, {"id": 2, "name": None}),
             ("d", {"id": 1, "name": "z"}, None), ("d", {"id": 2}, None)]
    rows = [(9 - i, "s.shopdb.user_info", "{}", json.dumps({"op": op, "before": b, "after": a, "source": {"file": "f", "pos": i, "row": 0}})) for i, (op, b, a) in enumerate(steps)]
    spark.createDataFrame(rows + [(20, *rows[2][1:])], MESSAGES).withColumn("arrived_at", F.current_timestamp()).write.parquet(f"{scratch}/binlog_messages.parquet")
    read_table(spark, f"{data_dir}/sf0.001", "table_columns").write.parquet(f"{scratch}/table_columns.parquet")
    assert rows_of(feed_care.lost_changes_report(spark, scratch)) == [(7, 8, "shopdb.user_info", 2, "name")]


def purged(topic, text, erased):
    """A message's value as it may be kept."""
    table = ".".join(topic.split(".")[1:3])
    rule = {r.table: r for r in USER_DATA}.get(table)
    if rule is None or text is None:
        return text
    try:
        raw = json.loads(text)
    except ValueError:
        return None
    event = (raw.get("payload") or raw) if isinstance(raw, dict) else None
    if not isinstance(event, dict) or event.get("op") not in ("r", "c", "u", "d"):
        return None
    for image in (event.get("before"), event.get("after")):
        if image and typed(image, rule.person, "bigint") in erased:
            for name in list(image):
                if name in rule.erased or not rule.erased and name != rule.person:
                    del image[name]
    return json.dumps(raw)


def comparable(text):
    try:
        return json_value(text)
    except ValueError:
        return text


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_purge(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    present = {r["id"] for r in changes.merge_changes_into_table(spark, folder).select("id").collect()}
    groups = defaultdict(set)
    for r in changes.key_change_lineage(spark, folder).collect():
        groups[r["entity_id"]].add(r["id"])
    erased = {i for ids in groups.values() if not ids & present for i in ids}
    assert erased
    want = {r["msg_id"]: purged(r["topic"], r["value"], erased) for r in read_table(spark, folder, "binlog_messages").collect()}
    out = feed_care.erased_users_purge(spark, folder)
    found = {r["msg_id"]: r["value"] for r in out.collect()}
    assert {k: comparable(v) for k, v in found.items()} == {k: comparable(v) for k, v in want.items()}

    again = read_table(spark, folder, "binlog_messages").drop("value").join(out, "msg_id")
    ids = spark.createDataFrame([(i,) for i in erased], "id long")
    assert {r["msg_id"]: comparable(r["value"]) for r in purge_messages(again, ids, USER_DATA).collect()} == {k: comparable(v) for k, v in found.items()}

    snapshot = spark.read.parquet(out.inputFiles()[0].rsplit("/", 2)[0] + "/user_info_snapshot.parquet")
    rows = {r["id"]: r for r in snapshot.collect()}
    for r in read_table(spark, folder, "user_info_snapshot").collect():
        assert rows[r["id"]].asDict() == ({c: None for c in snapshot.columns} | {"id": r["id"]} if r["id"] in erased else r.asDict())


def test_purge_takes_images_apart(spark):
    # made up: an order that moves from an erased user to another one
    image = {"id": 1, "consignee": "Ann", "total_amount": "5.00"}
    event = {"op": "u", "before": image | {"user_id": 7}, "after": image | {"user_id": 8}, "source": {"file": "f", "pos": 1, "row": 0}}
    rows = [(1, "s.shopdb.order_info", "{}", json.dumps({"schema": {"x": 1}, "payload": event})), (2, "s.shopdb.order_info", "{}", "{cut"),
            (3, "s.crm.ticket", "{}", "{cut"), (4, "heartbeat", None, None)]
    messages = spark.createDataFrame(rows, MESSAGES).withColumn("arrived_at", F.current_timestamp())
    found = {r["msg_id"]: r["value"] for r in purge_messages(messages, spark.createDataFrame([(7,)], "id long"), USER_DATA).collect()}
    first = json.loads(found.pop(1))
    assert first["schema"] == {"x": 1} and "consignee" not in first["payload"]["before"] and first["payload"]["after"] == event["after"]
    assert first["payload"]["before"]["total_amount"] == "5.00" and found == {2: None, 3: "{cut", 4: None}
