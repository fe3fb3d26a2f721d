"""Order queries against plain-Python versions over the messages themselves."""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import changes_once
from tidepool.plans import changes, logs
from tidepool.session import read_table

#: Fields used below, and how they are read from an image.
FIELDS = {"id": int, "order_id": int, "sku_id": int, "sku_num": int, "user_id": int, "province_id": int, "order_price": Decimal, "total_amount": Decimal,
          "sku_name": str, "order_status": str, "name": str, "create_time": lambda ms: dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))}


def value(image, field):
    v = (image or {}).get(field)
    if v is None or isinstance(v, (dict, list)):
        return None
    try:
        return FIELDS[field](v)
    except (ValueError, ArithmeticError):
        return None


def state(spark, folder, table):
    rows = {}
    for _, _, before, after, *_ in changes_once(spark, folder, table):
        rows.pop(value(before, "id"), None)
        if value(after, "id") is not None:
            rows[value(after, "id")] = after
    return rows


def test_times_near_the_limit(spark, scratch):
    # made up: commit, event and action times near the limits of 64 bits
    low, high = -2**63 + 5, 2**63 - 5
    change = '{"op":"c","after":{"id":1},"source":{"file":"f","pos":%d,"row":0,"ts_ms":%d}}'
    record = '{"common":{"mid":"m"},"ts":%d,"page":{"page_id":"p"},"displays":[{"item":"1","display_type":"d"}],"actions":[{"item":"1","ts":%d}]}'
    at = F.to_timestamp(F.lit("2026-03-02 10:00:00"))
    spark.createDataFrame([(i, "s.shopdb.t", "{}", change % (i, ms)) for i, ms in enumerate((low, high, 0))], "msg_id long, topic string, msg_key string, value string").withColumn(
        "arrived_at", at).write.parquet(f"{scratch}/binlog_messages.parquet")
    spark.createDataFrame([(1, "t", 0, record % (low, high))], "msg_id long, topic string, kafka_partition int, value string").withColumn(
        "arrived_at", at).write.parquet(f"{scratch}/app_log_messages.parquet")
    assert sum(r["messages"] for r in changes.change_lag_report(spark, scratch).collect()) == 3
    assert Counter((r["impressions"], r["clicked"]) for r in logs.display_click_through(spark, scratch).collect()) == {(1, 0): 1}
