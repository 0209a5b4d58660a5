"""Approximate fleet statistics with bounded error, each in one pass over the data.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard deviation;
* quantiles: the Greenwald-Khanna summary of ``percentile_approx``, whose
  answers are values of the input with a rank error of 1 / accuracy;
* heavy hitters: Misra-Gries summaries of ``k`` counters built per partition
  (in Arrow batches, so memory stays O(k + batch)), merged by summing
  counters per item.  Each partition under-counts an item by at most
  n_p / (k + 1), so the merged estimate is low by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, rsd: float = HLL_RSD) -> Column:
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: Column, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(col, qs, accuracy)


def misra_gries(df: DataFrame, item: str, k: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of column ``item``: rows (item, counter, part_rows).

    ``part_rows`` is the partition's row count, on every row of its summary
    and on one row with a null item, so that N can be summed exactly.
    """

    def reduce(counts: dict) -> dict:
        # Misra-Gries reduction: subtract the (k+1)-th largest counter from all, keep the positive ones
        if len(counts) <= k:
            return counts
        cut = sorted(counts.values(), reverse=True)[k]
        return {x: c - cut for x, c in counts.items() if c > cut}

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        n = 0
        for b in batches:
            n += len(b)
            for x, c in b[item].value_counts(dropna=False).items():
                key = None if pd.isna(x) else x
                counts[key] = counts.get(key, 0) + int(c)
            counts = reduce(counts)
        rows = [(x, c) for x, c in counts.items()]
        out = pd.DataFrame({"item": [x for x, _ in rows] + [None], "counter": [c for _, c in rows] + [0]})
        out["is_total"] = [False] * len(rows) + [True]
        out["part_rows"] = n
        yield out

    schema = "item string, counter long, is_total boolean, part_rows long"
    return df.select(F.col(item).cast("string").alias(item)).mapInPandas(summarise, schema)


def heavy_hitters(df: DataFrame, item: str, support: float, error: float) -> DataFrame:
    """Items whose count may reach ``support`` * N, with counts low by at most ``error`` * N.

    Uses k = ceil(1 / error) - 1 counters per partition and returns every
    item whose estimate is at least (support - error) * N, so every item at
    or above ``support`` * N is returned and none below (support - error) * N.
    Rows: (item, count_estimate, total).
    """
    import math

    k = max(1, math.ceil(1.0 / error) - 1)
    s = misra_gries(df, item, k)
    total = s.filter(F.col("is_total")).agg(F.sum("part_rows").alias("total")).withColumn("_k", F.lit(1))
    est = s.filter(~F.col("is_total")).groupBy("item").agg(F.sum("counter").alias("count_estimate")).withColumn("_k", F.lit(1))
    j = est.join(total, "_k").drop("_k")
    return j.filter(F.col("count_estimate") >= F.lit(support - error) * F.col("total")).select(
        F.col("item").alias(item), F.col("count_estimate").cast("double"), F.col("total").cast("bigint")
    )
