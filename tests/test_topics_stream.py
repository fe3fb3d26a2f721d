"""The published topics hold what the batch split writes."""

from tests.helpers import rows_of
from tidepool.plans import logs, streams


def test_topics_hold_the_rows_of_the_split(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = streams.log_topics_stream(spark, folder).select("msg_id", "pos", "value")
    want = logs.app_log_split_job(spark, folder).filter("route != 'rejected'").selectExpr("msg_id", "pos", "record as value")
    assert rows_of(got, json_cols=("value",)) == rows_of(want, json_cols=("value",))
