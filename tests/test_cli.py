"""The command-line entry writes a query's result to a new folder."""

import pytest

from tidepool.__main__ import main, resolve
from tidepool.plans import logs


def test_resolve_names_plan_functions():
    assert resolve("logs.daily_log_counts") is logs.daily_log_counts
    with pytest.raises(SystemExit):
        resolve("logs.no_such_query")


def test_main_writes_result_and_refuses_to_overwrite(spark, data_dir, scratch):
    out = f"{scratch}/daily"
    main(["logs.daily_log_counts", f"{data_dir}/sf0.001", out])
    assert spark.read.parquet(out).count() == logs.daily_log_counts(spark, f"{data_dir}/sf0.001").count()
    with pytest.raises(Exception):
        main(["logs.daily_log_counts", f"{data_dir}/sf0.001", out])
