"""Replay a landed topic table through a streaming job.

The table is cut into consecutive ranges of its arrival position; each range
is written as new files into the stream's source folder, and the job is then
run with ``trigger(availableNow=True)`` from the same checkpoint. Every range
is one micro-batch, and the job is stopped and restarted between ranges, the
way a backfill or a recovery exercise drives a production stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def position_cuts(df: DataFrame, order_col: str, chunks: int) -> list[float]:
    """Interior cut points splitting `order_col` into about equal ranges."""
    if chunks <= 1:
        return []
    probs = [i / chunks for i in range(1, chunks)]
    cuts = df.approxQuantile(order_col, probs, 0.001)
    return sorted(set(cuts))


def replay_chunks(df: DataFrame, order_col: str, source_dir: str, chunks: int) -> Iterator[int]:
    """Write `df` into `source_dir` one position range at a time, yielding the
    range number after each write so the caller can run the stream."""
    cuts = position_cuts(df, order_col, chunks)
    bounds = [None, *cuts, None]
    col = F.col(order_col)
    for i in range(len(bounds) - 1):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (col > lo)
        if hi is not None:
            cond = cond & (col <= hi)
        df.filter(cond).write.mode("append").parquet(source_dir)
        yield i


def run_available(start: Callable[[], object]) -> None:
    """Start a query (with an availableNow trigger) and wait until it has
    processed everything available."""
    q = start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def drive(spark: SparkSession, df: DataFrame, order_col: str, source_dir: str, chunks: int,
          start: Callable[[], object]) -> None:
    """Replay `df` in `chunks` ranges, restarting the query after each one."""
    for _ in replay_chunks(df, order_col, source_dir, chunks):
        run_available(start)


def drive_timed(df: DataFrame, order_col: str, source_dir: str, files: int, start: Callable[[], object]) -> None:
    """Write `df` as about so many files and run the query, which has a timed
    trigger and takes a few files per batch, until all are processed."""
    df.repartitionByRange(files, order_col).write.parquet(source_dir)
    q = start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
