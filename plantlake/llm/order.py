"""Running totals over a whole ordered table, without one task seeing a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_totals(rows: DataFrame, order: Sequence[str], sums: dict[str, str], keys: Sequence[str] = ()) -> DataFrame:
    """Add, per entry ``out: column`` of ``sums``, the total of ``column`` on earlier rows of the same ``keys``.

    Rows are range-partitioned by keys and order, so a key with most of the
    rows spreads over many ranges; a small table of totals per range carries
    the sums across.  ``order`` should be a total order: ties count in any
    order, yet always in the same one within a run, as the ranges are
    checkpointed.  Nulls sort first; null amounts count as 0.
    """
    keys, order = list(keys), list(order)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *keys).agg(*[F.sum(c).alias(f"_sum_{out}") for out, c in sums.items()])
    offsets = totals.select(
        F.col("_range").alias("_at"),
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.coalesce(F.sum(f"_sum_{out}").over(across), F.lit(0)).alias(f"_before_{out}") for out in sums],
    )
    same = F.col("_range") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    placed = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{out}") for out, c in sums.items()])
    return placed.join(offsets, same).select(*rows.columns, *[(F.col(f"_in_{out}") + F.col(f"_before_{out}")).alias(out) for out in sums])
