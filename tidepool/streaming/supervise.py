"""Keep a stream running: start it again when it fails."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


def supervise(start: Callable[[], StreamingQuery], restarts: int = 3, delay_s: float = 2.0) -> None:
    """Run a query until it is stopped or has nothing left to do. After a
    failure it goes on from its checkpoint, at most `restarts` times, each
    `delay_s` seconds after the failure; the next failure is raised."""
    while True:
        try:
            start().awaitTermination()
            return
        except StreamingQueryException:
            if restarts <= 0:
                raise
            restarts -= 1
            time.sleep(delay_s)
