"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# largest row count of a lookup table that is shipped whole to every task
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger table is left to
    the planner, which picks a shuffled join (and adaptive execution may
    still broadcast it when its measured size is small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# rows of a hundred bytes or so that one task sorts or groups at once
TASK_ROWS = 1 << 19
# log records with their attributes, of a kilobyte or more, that one task sorts or groups at once
TASK_RECORDS = 1 << 16


def dealt(df: DataFrame, rows: int, keys: list[str], task_rows: int = TASK_ROWS) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its ``rows`` need.

    Adaptive execution sizes tasks by their compressed bytes.  Ring slots and
    sorted times shrink twenty to sixty times, so such a task would need
    gigabytes.  Few rows are left to the planner.
    """
    parts = -(-rows // task_rows)
    return df.repartition(parts, *keys) if parts > df.sparkSession.sparkContext.defaultParallelism else df
