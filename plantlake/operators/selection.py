"""Exact order statistics per group without holding a group in one task.

``lower_median`` finds, per group, the value of rank (n - 1) div 2 (0-based).
Groups of at most ``BUCKETS`` values are sorted.  In larger ones it is found
by repeated bucketing: every pass histograms the remaining candidates of a
group into ``BUCKETS`` value ranges (a grouped count with map-side partial
aggregation), keeps only the bucket that holds the wanted rank, and narrows
the rank within it.  A group is done when its remaining candidates share one
value.  Each pass touches a shrinking candidate set (about 1 / BUCKETS of
the previous one for spread-out values), and its lineage is cut with
``checkpoint()``, so the work per pass is a scan plus a small shuffle,
whatever the size of the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantlake.operators.joins import dealt

BUCKETS = 1 << 16


def _bucket(v, lo, hi) -> F.Column:
    # halves keep (v - lo) / (hi - lo) finite even for values near the double range limits
    frac = (v / 2 - lo / 2) / (hi / 2 - lo / 2)
    b = F.floor(frac * F.lit(BUCKETS)).cast("bigint")
    return F.when(hi > lo, F.least(F.greatest(b, F.lit(0)), F.lit(BUCKETS - 1))).otherwise(F.lit(0))


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group of ``keys``: the lower median of the non-null ``value`` (element (n-1) div 2 of the sorted values)."""
    v = df.select(*keys, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    state = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).checkpoint()
    rows = state.agg(F.sum("_n")).first()[0] or 0
    large = state.filter(F.col("_n") > BUCKETS).select(*keys, F.floor((F.col("_n") - 1) / 2).cast("bigint").alias("_k"), "_lo", "_hi")
    # there is at most one large group per BUCKETS rows, so lists of these are sent to the rows
    small = dealt(v.join(F.broadcast(large.select(*keys)), keys, "left_anti"), rows, keys)
    group = Window.partitionBy(*keys)
    ranked = small.select("*", F.row_number().over(group.orderBy("_v")).alias("_r"), F.count(F.lit(1)).over(group).alias("_n"))
    results = [ranked.filter(F.col("_r") == F.floor((F.col("_n") + 1) / 2)).select(*keys, F.col("_v").alias(out))]
    results.append(large.filter(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias(out)))
    active = large.filter(F.col("_lo") < F.col("_hi"))
    cand = v.join(F.broadcast(active.select(*keys)), keys, "left_semi")
    # the least and the greatest candidate never share a bucket, so every pass leaves fewer
    while active.limit(1).count():
        c = cand.join(F.broadcast(active), keys).withColumn("_b", _bucket(F.col("_v"), F.col("_lo"), F.col("_hi")))
        hist = c.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"))
        hist = hist.join(F.broadcast(active.select(*keys, "_k")), keys)
        w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        pick = hist.filter((F.col("_before") <= F.col("_k")) & (F.col("_k") < F.col("_before") + F.col("_c"))).select(
            *keys, "_b", (F.col("_k") - F.col("_before")).alias("_k"), F.col("_blo").alias("_lo"), F.col("_bhi").alias("_hi")
        ).checkpoint()
        results.append(pick.filter(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias(out)))
        nxt = pick.filter(F.col("_lo") < F.col("_hi"))
        cand = c.join(F.broadcast(nxt.select(*keys, "_b")), keys + ["_b"], "left_semi").select(*keys, "_v").checkpoint()
        active = nxt.drop("_b")
    out_df = results[0]
    for r in results[1:]:
        out_df = out_df.unionByName(r)
    return out_df
