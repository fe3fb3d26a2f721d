"""Table selection forms and position cut-offs of the change queries."""

from tests.helpers import rows_of
from tidepool.plans import changes


def test_table_list_and_pattern_forms(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    everything = changes.select_tables(spark, folder, databases=("shopdb", "crm"))
    listed = changes.select_tables(spark, folder, databases=("shopdb", "crm"),
                                   tables=["shopdb.user_info", "crm.ticket"])
    pattern = changes.select_tables(spark, folder, databases=("shopdb", "crm"),
                                    pattern=r"shopdb\.user_.*|crm\..*")
    want = everything.filter("(database = 'shopdb' AND table = 'user_info') OR database = 'crm'")
    assert rows_of(listed) == rows_of(want)
    assert rows_of(pattern) == rows_of(want)
    # names match exactly, case included
    assert changes.select_tables(spark, folder, databases=("SHOPDB",)).count() == 0
    assert changes.select_tables(spark, folder, databases=("shopdb",), tables=["shopdb.USER_INFO"]).count() == 0


def test_state_as_of_the_end_is_the_current_state(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    at_end = changes.current_state_as_of(spark, folder, file="mysql-bin.999999", pos=0)
    assert rows_of(at_end) == rows_of(changes.current_state(spark, folder))
    at_start = changes.current_state_as_of(spark, folder, file="mysql-bin.000000", pos=0)
    assert at_start.count() == 0


def test_changes_since_splits_the_feed(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    after = changes.changes_since(spark, folder, file="mysql-bin.000127", pos=0)
    everything = changes.read_changes(spark, folder)
    before = everything.filter("file < 'mysql-bin.000127' OR (file = 'mysql-bin.000127' AND pos <= 0)")
    assert after.count() + before.count() == everything.count()
    assert after.filter("file < 'mysql-bin.000127'").count() == 0


def test_audit_and_dump_keep_changes_whole(spark, data_dir):
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.01"
    imgs = ("before", "after")
    read = changes.read_changes(spark, folder).select(
        "seq", F.split("topic", "[.]")[1].alias("database"), F.split("topic", "[.]")[2].alias("table"),
        "op", "before", "after")
    audit = changes.change_audit(spark, folder)
    assert rows_of(audit, json_cols=imgs) == rows_of(read, json_cols=imgs)
    dump = changes.user_info_raw_dump(spark, folder)
    feed = dump.filter("seq > 0")
    assert rows_of(feed, json_cols=imgs) == rows_of(
        audit.filter("database = 'shopdb' AND table = 'user_info'"), json_cols=imgs)
    snapshot_rows = spark.read.parquet(f"{folder}/user_info_snapshot.parquet").count()
    assert dump.filter("seq = 0 AND op = 'r' AND before IS NULL").count() == snapshot_rows


def test_envelope_preview_lines(spark, data_dir):
    import json
    import re
    folder = f"{data_dir}/sf0.01"
    rows = changes.user_info_envelope_preview(spark, folder).collect()
    snapshot_rows = spark.read.parquet(f"{folder}/user_info_snapshot.parquet").count()
    assert sum(1 for r in rows if r.seq == 0) == snapshot_rows
    for r in rows:
        assert r.line.startswith("envelope:")
        env = json.loads(r.line[len("envelope:"):])
        assert env["operation"] == r.operation and env["database"] == "shopdb"
        assert env["table"] == "user_info"
        if r.seq == 0:
            data = json.loads(r.data)
            assert r.operation == "read"
            if data.get("birthday") is not None:
                assert re.fullmatch(r"\d{4}-\d{2}-\d{2}", data["birthday"])
            assert isinstance(data.get("create_time", 0), int)
