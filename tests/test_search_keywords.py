"""Spellings of a search keyword that count as one."""

from tidepool.plans.logs import plain_keyword, search_keywords_daily


def test_spellings_unify():
    assert plain_keyword("  Winter　\tCOAT ") == "winter coat"
    assert plain_keyword("Ｗinter coat") == "winter coat"  # full-width W
    assert plain_keyword("Café") == plain_keyword("CAFÉ") == "café"
    assert plain_keyword("cafe") != plain_keyword("café")
    assert plain_keyword(" ") == "" and plain_keyword(None) is None


def test_keywords_are_unified_once_per_day(spark, data_dir):
    rows = search_keywords_daily(spark, f"{data_dir}/odd").collect()
    assert rows and len({(r.day, r.keyword) for r in rows}) == len(rows)
    assert all(r.keyword == plain_keyword(r.keyword) != "" and 1 <= r.devices <= r.searches for r in rows)
