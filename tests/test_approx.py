"""Approximate reports stay within their error bounds of the exact answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators import logs as L
from tidepool.functions import jsonv
from tidepool.functions.timefn import day_of_ts
from tidepool.plans import logs
from tidepool.session import read_table


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_daily_devices_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    approx = {r.day: r.devices for r in logs.approx_daily_devices(spark, folder).collect()}
    checked = L.validate_logs(L.decode_logs(read_table(spark, folder, "app_log_messages")))
    exact = {r.day: r.n for r in checked.filter("valid").groupBy(
        day_of_ts(F.col("arrived_at")).alias("day")).agg(F.count_distinct("mid").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_dwell_quantiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = {r.page_id: r for r in logs.approx_page_dwell_quantiles(spark, folder).collect()}
    pages = logs.reported_logs(spark, folder).filter(F.col("route") == "page")
    dt = jsonv.get(F.col("doc"), "$.page.during_time", "variant")
    kind = jsonv.variant_kind(dt)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    vals = pages.select("page_id", F.when(numeric, F.try_variant_get(dt, "$", "bigint")).alias("v")).filter(
        "v IS NOT NULL")
    ranked = vals.withColumn("r", F.row_number().over(Window.partitionBy("page_id").orderBy("v")))
    per_page = {}
    for r in ranked.collect():
        per_page.setdefault(r.page_id, []).append(r.v)
    assert got.keys() == per_page.keys()
    for page, values in per_page.items():
        values.sort()
        n = len(values)
        assert got[page].views == n
        for q, est in ((0.5, got[page].p50_ms), (0.95, got[page].p95_ms)):
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (page, q)
