"""The copies of all tables against a fold over the messages in plain Python."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import changes_once, forget_last_commit
from tidepool.plans import streams
from tidepool.session import read_table
from tidepool.sources.topics import read_table_stream
from tidepool.streaming.__main__ import main
from tidepool.streaming.mirror import Mirror, start_mirror
from tidepool.streaming.replay import run_available

MESSAGES = "msg_id long, topic string, msg_key string, value string"


def as_text(v):
    return v if isinstance(v, str) else json.dumps(v)


def copies(spark, folder, database):
    keys = {r["msg_id"]: sorted(json.loads(r["msg_key"])) for r in read_table(spark, folder, "binlog_messages").collect() if r["msg_key"] and r["msg_key"].startswith("{")}
    tables = {".".join(r["topic"].split(".")[1:3]) for r in read_table(spark, folder, "binlog_messages").select("topic").distinct().collect()}
    rows = {}
    for table in tables:
        if table.split(".")[0] != database:
            continue
        for _, _, before, after, _, seq in changes_once(spark, folder, table):
            for image, present in ((before, False), (after, True)):
                fields = {k: as_text(v) for k, v in (image or {}).items() if v is not None}
                names = keys.get(seq, [])
                if names and all(n in fields for n in names):
                    key = table, json.dumps({n: fields[n] for n in names}, separators=(",", ":"))
                    rows.pop(key, None)
                    if present:
                        rows[key] = fields
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_table_is_copied(spark, data_dir, tables):
    found = streams.database_mirror_stream(spark, f"{data_dir}/{tables}").collect()
    rows = {(r["table_name"], r["row_key"]): json.loads(r["row_image"]) for r in found}
    assert len(rows) == len(found) and rows == copies(spark, f"{data_dir}/{tables}", "shopdb")


def change(i, op, before, after, table="line"):
    # made up: rows with a key of two columns
    key = json.dumps({"b": 1, "a": 1})
    return i, f"s.shopdb.{table}", key, json.dumps({"op": op, "before": before, "after": after, "source": {"file": "f", "pos": i, "row": 0}})


def test_new_columns_repeated_batches_and_the_command(spark, scratch):
    def add(*rows):
        spark.createDataFrame(list(rows), MESSAGES).withColumn("arrived_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{scratch}/source")

    def run():
        stream = read_table_stream(spark, f"{scratch}/source", spark.read.parquet(f"{scratch}/source").schema)
        run_available(lambda: start_mirror(stream, Mirror(spark, f"{scratch}/copies"), ["shopdb"], f"{scratch}/checkpoint"))

    add(change(1, "c", None, {"a": 1, "b": "x", "n": 5}), change(2, "c", None, {"a": 2, "b": "x", "n": 6}), change(3, "c", None, {"a": 3, "n": 6}))
    run()
    mirror = Mirror(spark, f"{scratch}/copies")
    assert mirror.columns("shopdb.line") == ["a", "b", "n"]
    add(change(5, "u", {"a": "1", "b": "x"}, {"a": 9, "b": "x", "n": 5, "colour": "red"}), change(4, "d", {"a": 2, "b": "x"}, None))
    run()
    forget_last_commit(f"{scratch}/checkpoint")
    run()
    assert mirror.columns("shopdb.line") == ["a", "b", "n", "colour"]
    assert [r.asDict() for r in mirror.read("shopdb.line").collect()] == [{"a": "9", "b": "x", "n": "5", "colour": "red"}]
    add(change(6, "c", None, {"a": 1, "b": 1}, "other"))
    main(["mirror", "--folder", f"{scratch}/source", "--to", f"{scratch}/copies", "--checkpoint", f"{scratch}/checkpoint", "--trigger", "once"])
    assert sorted((r["table_name"], r["row_key"]) for r in Mirror(spark, f"{scratch}/copies").rows().collect()) == [
        ("shopdb.line", '{"a":"9","b":"x"}'), ("shopdb.other", '{"a":"1","b":"1"}')]
