"""Properties of the repair, the split and the changelog fold."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.plans import logs


def test_split_accounts_for_every_message(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = logs.app_log_split_job(spark, folder)
    per_msg = out.filter(F.col("route") != "display").groupBy("msg_id").count()
    n_messages = spark.read.parquet(f"{folder}/app_log_messages.parquet").count()
    assert per_msg.count() == n_messages
    assert per_msg.filter("count != 1").count() == 0


def test_at_most_one_kept_claim_per_device(spark, data_dir):
    rep = logs.repair_new_flag(spark, f"{data_dir}/sf0.01")
    kept = rep.filter(F.col("is_new") == "1").groupBy("mid").count()
    assert kept.filter("count > 1").count() == 0
    assert rep.filter(F.col("repaired") & (F.col("is_new") != "0")).count() == 0


# A change: (op, before id, after id, payload value); positions are the list order.
change = st.tuples(st.sampled_from("rcud"), st.integers(0, 4), st.integers(0, 4), st.integers(0, 9))


def _apply_one_at_a_time(seq):
    table = {}
    for op, b, a, v in seq:
        if op in "rc":
            table[a] = v
        elif op == "u":
            table.pop(b, None)
            table[a] = v
        else:
            table.pop(b, None)
    return table


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25))
def test_fold_equals_applying_changes_one_at_a_time(spark, seq):
    rows = []
    for i, (op, b, a, v) in enumerate(seq):
        before = None if op in "rc" else (b, v - 1)
        after = None if op == "d" else (a, v)
        rows.append(("f1", i, 0, i, op, before, after))
    img = "struct<id:bigint,v:int>"
    typed = spark.createDataFrame(
        rows, f"file string, pos bigint, row int, seq bigint, op string, before_row {img}, after_row {img}"
    ).withColumn("ts_ms", F.lit(0).cast("bigint"))
    state = C.current_state(C.changelog(typed), "id")
    got = {r.key_value: r.image.v for r in state.collect()}
    assert got == _apply_one_at_a_time(seq)
