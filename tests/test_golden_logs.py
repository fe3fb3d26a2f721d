"""Golden cases for decode, validate, repair and routing.

Every log record below is made up for the test: each pins one rule of the
new-visitor repair or of the split into launch, page, impression and reject.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import json_value
from tidepool.operators import logs as L

CASES = [
    (1, '{"common":{"mid":"a","is_new":"1"},"start":{"entry":"icon"},"ts":1704067200000}'),
    (2, '{"common":{"mid":"a","is_new":"1"},"page":{"page_id":"home"},"displays":[{"item":"x"},{"item":"y","page_id":"old"}],"ts":1704067201000}'),
    (3, '{"common":{"mid":"b","is_new":"0"},"page":{"page_id":"home"},"ts":1704067202000}'),
    (4, '{"common":{"mid":"b","is_new":"1"},"page":{"page_id":"cart"},"displays":[],"ts":1704153600000}'),
    (5, '{"common":{"mid":"b","is_new":"1"},"page":{"page_id":"home"},"ts":1704060000000}'),
    (6, '{"common":{"mid":"c"},"start":{},"page":{"page_id":"home"},"displays":[{"item":"z"}],"ts":1704067203000}'),
    (7, '{"common":{"mid":"c","is_new":1},"start":"","page":{},"displays":[{"item":"z"}],"ts":"1704067204000"}'),
    (8, '{"common":{"mid":"c","is_new":"1"},"err":{"code":7}}'),
    (9, '{"common":{"mid":"d","is_new":"1"},"page":{"page_id":"home"}}'),
    (10, '{bad'),
    (11, '[1]'),
    (12, '{"page":{"page_id":"home"},"ts":1704067205000}'),
    (13, '{"common":{"mid":"e","is_new":"1"},"displays":[{"item":"x"}],"ts":1704067206000}'),
    (14, '{"common":{"mid":"e"},"page":{"page_id":"home"},"displays":[null]}'),
    (15, None),
]


@pytest.fixture(scope="module")
def messages(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, v, t0 + dt.timedelta(seconds=i), "ods_app_log", 0) for i, v in CASES]
    return spark.createDataFrame(
        rows, "msg_id bigint, value string, arrived_at timestamp, topic string, kafka_partition int")


@pytest.fixture(scope="module")
def routed(messages):
    return L.route_rows(L.repair_new_flag(L.validate_logs(L.decode_logs(messages)))).cache()


def test_reasons(messages):
    got = {r.seq: r.reason for r in L.validate_logs(L.decode_logs(messages)).collect()}
    assert got[10] == got[11] == got[15] == "malformed_json"
    assert got[12] == "missing_mid"
    assert got[13] == "displays_without_page"
    assert got[14] == "bad_displays"
    assert all(got[i] is None for i in range(1, 10))


def test_fail_mode_raises(messages):
    with pytest.raises(Exception, match="rejected log message"):
        L.validate_logs(L.decode_logs(messages), on_error="fail").collect()


def test_routes_and_totals(routed):
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    assert counts == {"start": 2, "page": 7, "display": 3, "rejected": 6}
    routes = {r.seq: r.route for r in routed.filter("route != 'display'").collect()}
    assert routes[1] == routes[6] == "start"
    assert all(routes[i] == "page" for i in (2, 3, 4, 5, 7, 8, 9))


def test_repaired_flags(routed):
    flags = {r.seq: r.is_new for r in routed.filter("route in ('start', 'page')").collect()}
    assert flags == {1: "1", 2: "0", 3: "0", 4: "1", 5: "0", 6: None, 7: "1", 8: "0", 9: "1"}


def test_display_payloads(routed):
    disp = sorted((r.seq, r.pos, json_value(r.record)) for r in routed.filter("route = 'display'").collect())
    assert disp == [
        (2, 0, json_value('{"item":"x","page_id":"home"}')),
        (2, 1, json_value('{"item":"y","page_id":"home"}')),
        (7, 0, json_value('{"item":"z"}')),
    ]


def test_page_record_keeps_own_displays_and_unknown_fields(routed):
    rec = {r.seq: r.record for r in routed.filter("route = 'page'").collect()}
    assert '"page_id":"old"' in rec[2].replace(" ", "")
    assert json_value(rec[2]).count('"is_new": "0"') == 1
    assert '"err"' in rec[8]


def test_first_visit_dates(messages):
    fv = L.first_visits(L.validate_logs(L.decode_logs(messages)))
    got = {r.mid: r.first_visit_date for r in fv.collect()}
    assert got == {"a": "2024-01-01", "b": "2024-01-02", "c": "2024-01-01", "d": None}


def test_repair_is_idempotent(messages):
    once = L.repair_new_flag(L.validate_logs(L.decode_logs(messages)))
    twice = L.repair_new_flag(once.drop("repaired"))
    a = {r.seq: r.is_new for r in once.collect()}
    b = {r.seq: r.is_new for r in twice.collect()}
    assert a == b


def test_known_devices_merge(messages):
    checked = L.validate_logs(L.decode_logs(messages))
    earlier = checked.filter(F.col("seq") <= 2)
    later = checked.filter(F.col("seq") > 2)
    known = L.first_visits(earlier)
    rep = L.repair_new_flag(later, known=known)
    flags = {r.seq: r.is_new for r in rep.filter("valid").collect()}
    assert flags[4] == "1" and flags[5] == "0" and flags[7] == "1"


def test_first_visit_dates_in_another_time_zone(messages):
    fv = L.first_visits(L.validate_logs(L.decode_logs(messages)), tz="America/New_York")
    got = {r.mid: r.first_visit_date for r in fv.collect()}
    assert got == {"a": "2023-12-31", "b": "2024-01-01", "c": "2023-12-31", "d": None}
