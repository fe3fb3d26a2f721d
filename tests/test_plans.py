"""Physical plan shapes that matter at scale."""

from tidepool.operators import logs as L
from tidepool.plans import changes, logs
from tidepool.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_once_in_decode(spark, data_dir):
    m = read_table(spark, f"{data_dir}/sf0.001", "app_log_messages")
    checked = L.validate_logs(L.decode_logs(m)).filter("valid")
    plan = _plan(checked)
    assert plan.count("parseJson") == 1


def test_repair_shuffles_claims_and_first_claims_only(spark, data_dir):
    checked = logs.checked_logs(spark, read_table(spark, f"{data_dir}/sf0.001", "app_log_messages"))
    text = _plan(L.repair_new_flag(checked))
    # one exchange for the first claims, one for the claims side of the join;
    # the non-claim rows are not shuffled
    assert text.count("Exchange hashpartitioning") <= 2


def test_no_python_in_batch_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for q in (logs.daily_log_counts, logs.app_log_split_job, changes.current_state,
              changes.typed_cast_failures, changes.key_change_lineage):
        text = _plan(q(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text, q.__name__


def test_current_state_is_one_aggregation(spark, data_dir):
    state = changes.current_state(spark, f"{data_dir}/sf0.001")
    text = _plan(state)
    assert text.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in text


def test_table_choice_reaches_the_scan(spark, data_dir):
    text = _plan(changes.typed_changes(spark, f"{data_dir}/sf0.001"))
    assert "StringContains(topic,.shopdb.user_info)" in text
    text = _plan(changes.select_tables(spark, f"{data_dir}/sf0.001"))
    assert "StringContains(topic,.shopdb)" in text
