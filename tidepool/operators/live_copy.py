"""Copy a database table in ranges of its key while it is being written to.

The ranges are read one after another, so no single moment holds for the whole
copy. Each range is noted with the log positions before and after its read. A
row then counts as written at the position before, and every later change of
the log is applied on top of it. A change made between the two positions may be
in the row already; applying it again ends in the same row, because the last
change of a key decides. Changes before that position are in the row for
certain and are left out, for each range by its own position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators import changes as C
from tidepool.session import Scratch

Position = tuple[str, int]  # log file and place in it


@dataclass
class RangeCopy:
    """Rows whose key is at least `low` and below `high` (None: no border)."""

    low: Any
    high: Any
    before: Position
    after: Position
    rows: DataFrame


def copy_ranges(read: Callable[[Any, Any], DataFrame], position: Callable[[], Position], borders: list, tables: Scratch) -> list[RangeCopy]:
    """Read the live table range by range. `read` gives the rows between two
    keys as they are when its result is written, and `position` the log's
    present end. `borders` are rising keys; with none the table is one range."""
    copies = []
    for low, high in zip([None, *borders], [*borders, None]):
        before = position()
        rows = tables.keep(read(low, high))
        copies.append(RangeCopy(low, high, before, position(), rows))
    return copies


def within(key: Column, low, high) -> Column:
    above = F.lit(True) if low is None else key >= low
    return above if high is None else above & (key < high)


def combine(copies: list[RangeCopy], log: DataFrame, key: str) -> DataFrame:
    """The table after the last change of `log`, a changelog that reaches at
    least from the first range's position before to the last one's after. Rows
    with a null key are left out."""
    key_value, news, rows = F.col("image")[key], F.lit(False), None
    for c in copies:
        file, pos = c.before
        news = news | (within(key_value, c.low, c.high) & ((F.col("file") > file) | ((F.col("file") == file) & (F.col("pos_in_log") > pos))))
        part = c.rows.select(F.lit(file).alias("file"), F.lit(pos).cast("bigint").alias("pos_in_log"), F.lit(2**31 - 1).alias("row"), F.lit(0).alias("pos"),
                             F.lit("+I").alias("row_kind"), F.struct(*c.rows.columns).alias("image"))
        rows = part if rows is None else rows.unionByName(part)
    changes = log.filter(news).select(*rows.columns)
    return C.current_state(rows.unionByName(changes), key).select("image.*")
