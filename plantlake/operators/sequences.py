"""Ordered-sequence primitives that stay balanced on skewed keys.

Per-key sequence logic (previous value, forward fill, runs) is normally a
window partitioned by the key.  A single busy controller would then become a
single task holding all of its rows.  These helpers split each key into
chunks (typically time buckets) so that every window partition is bounded by
one chunk; the value crossing a chunk boundary is carried from a small
per-chunk summary table, computed with ordinary aggregation and a window over
the summaries.  Results are identical to the unchunked window.

``order`` must give a total order within a key (add tie-breakers), because
the last row of a chunk is found by ``max(struct(order...))``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantlake.functions.timecols import MICROS_PER_HOUR


def time_chunk(ts: str, micros: int = 24 * MICROS_PER_HOUR) -> Column:
    """Chunk id of a timestamp column: whole ``micros`` periods since 1970."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(micros)).cast("bigint")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` = value of ``c`` on the previous row of the same key (null on the first)."""
    keys, order, cols = list(keys), list(order), list(cols)
    d = df.withColumn("_chunk", chunk)
    ck = keys + ["_chunk"]
    w = Window.partitionBy(*ck).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    for c in cols:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    if len(order) == 1:
        # keeps single values, so the rows need not be sorted once more for it
        last_row = F.struct(*[F.max_by(c, order[0]).alias(f"_v_{c}") for c in cols])
    else:
        last_row = F.max(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(f"_v_{c}") for c in cols]))
    summary = df.withColumn("_chunk", chunk).groupBy(*ck).agg(last_row.alias("_last"))
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    carry = summary.select(*ck, F.lag("_last").over(cw).alias("_carry"))
    d = d.join(carry, ck, "left")
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_carry").getField(f"_v_{c}")).otherwise(F.col(prefix + c)))
    return d.drop("_chunk", "_rn", "_carry")


def with_forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add ``out`` = latest non-null value of ``col`` at or before each row of its key."""
    keys, order = list(keys), list(order)
    d = df.withColumn("_chunk", chunk)
    ck = keys + ["_chunk"]
    w = Window.partitionBy(*ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_within", F.last(col, ignorenulls=True).over(w))
    last_nn = F.max(F.when(F.col(col).isNotNull(), F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(col).alias("_v"))))
    summary = d.groupBy(*ck).agg(last_nn.getField("_v").alias("_last"))
    cw = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*ck, F.last("_last", ignorenulls=True).over(cw).alias("_carry"))
    d = d.join(carry, ck, "left")
    return d.withColumn(out, F.coalesce(F.col("_within"), F.col("_carry"))).drop("_chunk", "_within", "_carry")


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the number of earlier rows of the same key, from 0."""
    keys = list(keys)
    d = df.withColumn("_chunk", chunk)
    ck = keys + ["_chunk"]
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = d.groupBy(*ck).agg(F.count(F.lit(1)).alias("_n")).select(*ck, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    d = d.withColumn(out, F.row_number().over(Window.partitionBy(*ck).orderBy(*order)) - 1).join(carry, ck)
    return d.withColumn(out, F.col(out) + F.col("_carry")).drop("_chunk", "_carry")


def followed(starts: DataFrame, steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row that a chain of ``steps`` from one of ``starts`` passes, the starts included.

    ``steps`` has the columns ``keys`` and ``to``, a struct of the same columns:
    where the chain goes on.  Chains must not meet or close.  Each round doubles
    the length of a step, so a chain of a million rows takes twenty rounds and
    is never held in one place.
    """
    keys = list(keys)
    reached, steps = starts.select(*keys).checkpoint(), steps.select(*keys, "to").checkpoint()
    while not steps.isEmpty():
        reached = reached.unionByName(reached.join(steps, keys).select("to.*")).checkpoint()
        onward = steps.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("to").alias("_to"))
        meets = reduce(lambda a, b: a & b, [F.col("to")[k] == F.col(f"_{k}") for k in keys])
        steps = steps.join(onward, meets).select(*keys, F.col("_to").alias("to")).checkpoint()
    return reached
