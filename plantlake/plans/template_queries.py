"""Templates of system-logger messages, ready for the classifier's catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake.operators import classify as C
from plantlake.operators import templates as T
from plantlake.plans.syslog_queries import distinct_entries


def message_templates(spark: SparkSession, root: str, rules: list[C.Rule] | None = None) -> DataFrame:
    """One row per message template, with its expression, how often it occurs and the catalogue's pattern for it.

    An entry counts for the first template by rank that matches it; those with
    most literal text come first.  A template without a pattern shows messages
    that the catalogue misses: its expression can be added as a rule, for
    instance in :func:`plantlake.plans.table_jobs.log_table_reclassify`.
    """
    per_sender = distinct_entries(spark, root).groupBy("message", "net_id").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")).checkpoint()
    messages = per_sender.groupBy("message").agg(F.sum("n").alias("n"), F.first(C.hits(F.col("message"), rules)).alias("hits"))
    placed = T.message_templates(messages.select("message", "n")).checkpoint()
    pattern = C.classification(rules)[1]
    # counts per template and pattern: the most frequent pattern, unless most entries have none
    named = messages.select("message", "n", pattern).join(placed, "message").groupBy("template", "pattern").agg(F.sum("n").alias("n"))
    unknown = F.coalesce(F.sum(F.when(F.col("pattern").isNull(), F.col("n"))), F.lit(0))
    most = F.min(F.when(F.col("pattern").isNotNull(), F.struct((-F.col("n")).alias("n"), "pattern")))["pattern"]
    patterns = named.groupBy("template").agg(F.when(2 * unknown <= F.sum("n"), most).alias("pattern"))
    totals = per_sender.join(placed, "message").groupBy("template", "literal").agg(
        F.sum("n").alias("messages"), F.countDistinct("net_id").alias("controllers"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    # a row per template, not per message; the template that is one field has no literal text and comes last
    rank = F.row_number().over(Window.orderBy(F.desc("literal"), "template")).cast("int")
    return totals.join(patterns, "template").select(
        rank.alias("rank"), T.expression(F.col("template")).alias("expression"), "messages", "controllers", "first_ts", "last_ts", "pattern"
    )
