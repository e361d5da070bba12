"""Joining a small, size-checked table onto a large one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``small`` to ``large``, broadcasting it only when it has at most ``max_rows`` rows.

    Used for per-segment tables whose keys are very unevenly shared (one
    segment can hold every unit): a broadcast keeps such keys from landing in
    one task.  The count is an action on the small side; beyond the bound the
    join is a regular shuffle join, whose skewed partitions AQE splits.
    """
    if small.count() <= max_rows:
        return large.join(F.broadcast(small), on=on, how=how)
    return large.join(small, on=on, how=how)
