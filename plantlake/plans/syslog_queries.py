"""Queries over system-logger entries: records, severity, classification and its analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantlake import sources
from plantlake.functions.timecols import MICROS_PER_HOUR, seconds_between, ts_nanos, utc_day
from plantlake.operators import classify as C
from plantlake.operators import records as REC
from plantlake.operators.joins import TASK_RECORDS, dealt
from plantlake.operators.sequences import time_chunk, with_forward_fill, with_previous

ENTRY_COLS = ["net_id", "ts", "observed_ts", "sender", "sender_port", "types", "message"]


def distinct_entries(spark: SparkSession, root: str) -> DataFrame:
    return sources.syslog_entries(spark, root).distinct()


def classified(entries: DataFrame, with_captures: bool = False) -> DataFrame:
    """Distinct entries with severity, matched, pattern, category (and ``caps`` when asked).

    The hit list is an aggregate result of the de-duplicating group-by (all
    copies of an entry have the same message, so any copy's hits will do).
    Being an aggregate output rather than a grouping key, filters on
    ``matched``, ``pattern`` or ``category`` stay above the aggregate and the
    optimizer cannot copy the 22 regex tests into each later use.
    """
    e = dealt(entries.select(*ENTRY_COLS), entries.count(), ENTRY_COLS, TASK_RECORDS)
    e = e.groupBy(*ENTRY_COLS).agg(F.first(C.hits(F.col("message"))).alias("hits"))
    cols = [
        *ENTRY_COLS,
        REC.logger_severity_number(F.col("types")).alias("severity_number"),
        REC.logger_severity_text(F.col("types")).alias("severity_text"),
        *C.classification(),
    ]
    if with_captures:
        cols.append(C.captures().alias("caps"))
    return e.select(*cols)


def syslog_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity of each distinct logger entry from its type list: error > warning > INFO."""
    e = distinct_entries(spark, root)
    return e.select(
        "net_id",
        "ts",
        "observed_ts",
        "sender",
        "message",
        REC.logger_severity_number(F.col("types")).alias("severity_number"),
        REC.logger_severity_text(F.col("types")).alias("severity_text"),
    )


def syslog_records(spark: SparkSession, root: str, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Logger entries as log records: resource identity, scope, severity, logger attributes."""
    r = REC.syslog_records(sources.syslog_entries(spark, root), service)
    return r.select("service_name", "net_id", "scope", "ts", "observed_ts", "body", "severity_number", "severity_text", "attributes")


def classify_syslog(spark: SparkSession, root: str) -> DataFrame:
    """Pattern and category of each distinct logger message; the last matching rule wins."""
    c = classified(sources.syslog_entries(spark, root))
    return c.select("net_id", "ts", "message", "matched", "pattern", "category", "severity_text")


def classify_captures(spark: SparkSession, root: str) -> DataFrame:
    """Named fields of every matching rule, one row per entry and attribute."""
    c = classified(sources.syslog_entries(spark, root), with_captures=True).filter("matched")
    x = c.select("net_id", "ts", "message", "pattern", F.explode("caps").alias("c"))
    return x.select("net_id", "ts", "message", "pattern", F.col("c.attribute").alias("attribute"), F.col("c.value").alias("value"))


def shape_triage(classified_df: DataFrame, n: int = 50) -> DataFrame:
    """Most frequent digit-masked shapes of unmatched messages (distributed top-n)."""
    u = classified_df.filter(~F.col("matched")).withColumn("shape", C.message_shape(F.col("message")))
    g = u.groupBy("shape").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("net_id").alias("controllers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    top = g.orderBy(F.desc("messages"), F.asc("shape")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("shape"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "shape", "messages", "controllers", "first_ts", "last_ts")


def unmatched_message_shapes(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Triage of messages no rule knows: top-n digit-masked shapes."""
    return shape_triage(classified(sources.syslog_entries(spark, root)), n)


def category_severity_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily message counts per controller, classifier category and severity."""
    c = classified(sources.syslog_entries(spark, root))
    return c.groupBy(
        "net_id", utc_day(F.col("ts")).alias("day"), F.coalesce(F.col("category"), F.lit("unmatched")).alias("category"), "severity_text"
    ).agg(F.count(F.lit(1)).alias("messages"))


def message_bursts(spark: SparkSession, root: str, gap_s: float = 5, min_messages: int = 20) -> DataFrame:
    """Message floods per controller: runs of entries at most gap_s apart, with error share and top category."""
    c = classified(sources.syslog_entries(spark, root)).withColumn("category", F.coalesce(F.col("category"), F.lit("unmatched")))
    order = ["ts", "observed_ts", "sender", "sender_port", "message"]
    chunk = time_chunk("ts", MICROS_PER_HOUR)
    p = with_previous(c.drop("types"), ["net_id"], order, ["ts"], chunk)
    p = p.withColumn(
        "_start", F.when(F.col("prev_ts").isNull() | (seconds_between(F.col("ts"), F.col("prev_ts")) > F.lit(gap_s)), F.col("ts"))
    )
    runs = with_forward_fill(p, ["net_id"], order, "_start", chunk, "start_ts")
    per_cat = runs.groupBy("net_id", "start_ts", "category").agg(F.count(F.lit(1)).alias("_n"))
    # most frequent category, ties by name ascending
    wcat = Window.partitionBy("net_id", "start_ts").orderBy(F.desc("_n"), F.asc("category"))
    top = per_cat.withColumn("_r", F.row_number().over(wcat)).filter("_r = 1").select("net_id", "start_ts", F.col("category").alias("top_category"))
    agg = runs.groupBy("net_id", "start_ts").agg(
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("severity_text") == "ERROR").alias("errors"),
        F.count_if(F.col("pattern") == "logger_throttled").alias("throttled"),
    )
    return (
        agg.filter(F.col("messages") >= min_messages)
        .join(top, ["net_id", "start_ts"], "left")
        .select("net_id", "start_ts", "end_ts", "messages", "errors", "throttled", "top_category")
    )


def captures_map(spark: SparkSession, root: str) -> DataFrame:
    """Matched distinct entries with their captures as a map attribute -> value."""
    c = classified(sources.syslog_entries(spark, root), with_captures=True).filter("matched")
    return c.withColumn("caps", F.map_from_entries(F.col("caps")))


def axis_error_top(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k axes per controller by motion fault messages."""
    c = captures_map(spark, root).filter((F.col("category") == "motion") & F.col("caps")["tclogger_axis_id"].isNotNull())
    c = c.select(
        "net_id",
        "ts",
        "message",
        "pattern",
        F.col("caps")["tclogger_axis_id"].try_cast("bigint").alias("axis_id"),
        F.col("caps")["tclogger_axis"].alias("axis"),
    )
    latest_axis = F.min(
        F.when(F.col("axis").isNotNull(), F.struct((F.lit(0) - F.unix_micros("ts")).alias("a"), F.col("message").alias("m"), F.col("axis").alias("x")))
    )
    g = c.groupBy("net_id", "axis_id").agg(
        F.count(F.lit(1)).alias("faults"),
        F.countDistinct("pattern").alias("patterns"),
        F.max("ts").alias("last_ts"),
        latest_axis.getField("x").alias("axis"),
    )
    w = Window.partitionBy("net_id").orderBy(F.desc("faults"), F.asc("axis_id"))
    return (
        g.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("net_id", "axis_id", "rank", "axis", "faults", "patterns", "last_ts")
    )


CODE_ATTRIBUTES = ["tclogger_code", "tclogger_error_code", "tclogger_exception_code"]


def error_code_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each extracted error code per pattern and on how many controllers."""
    c = classified(sources.syslog_entries(spark, root), with_captures=True).filter("matched")
    x = c.select(*ENTRY_COLS, "pattern", F.explode("caps").alias("c")).filter(F.col("c.attribute").isin(CODE_ATTRIBUTES))
    x = x.withColumn("code", F.regexp_replace(F.upper(F.col("c.value")), "^0X", "")).drop("c").distinct()
    return x.groupBy("pattern", "code").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("net_id").alias("controllers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def exception_tasks(spark: SparkSession, root: str) -> DataFrame:
    """PLC runtime exceptions per application, task and code, with first and last occurrence."""
    c = captures_map(spark, root).filter(F.col("pattern") == "plc_exception")
    c = c.select(
        "net_id",
        "ts",
        "message",
        F.col("caps")["tclogger_plc_application"].alias("plc_application"),
        F.col("caps")["tclogger_task"].alias("task"),
        F.lower(F.col("caps")["tclogger_exception_code"]).alias("exception_code"),
        F.col("caps")["tclogger_exception_reason"].alias("reason"),
        F.col("caps")["tclogger_rip"].alias("rip"),
    )
    latest = F.min(F.struct((F.lit(0) - F.unix_micros("ts")).alias("a"), F.col("message").alias("m"), F.col("rip").alias("r")))
    return c.groupBy("net_id", "plc_application", "task", "exception_code").agg(
        F.count(F.lit(1)).alias("exceptions"),
        F.countDistinct("reason").alias("reasons"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        latest.getField("r").alias("last_rip"),
    )


def activations(spark: SparkSession, root: str) -> DataFrame:
    c = captures_map(spark, root).filter(F.col("pattern") == "activate_configuration")
    return c.select(
        "net_id",
        "ts",
        "message",
        F.col("caps")["tclogger_source_host"].alias("source_host"),
        F.col("caps")["tclogger_source_net_id"].alias("source_net_id"),
        F.col("caps")["tclogger_user"].alias("user"),
    )


def activation_audit(spark: SparkSession, root: str) -> DataFrame:
    """Configuration activations numbered per controller, with the previous activating user."""
    a = activations(spark, root)
    w = Window.partitionBy("net_id").orderBy("ts", "message")
    return a.select(
        "net_id",
        "ts",
        F.row_number().over(w).cast("bigint").alias("activation_no"),
        "source_host",
        "source_net_id",
        "user",
        F.lag("user").over(w).alias("previous_user"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) string edges.

    Min-label propagation: every node starts with its own label and takes the
    least label among its neighbours until no label changes.  Each round is a
    join and an aggregation; lineage is cut with ``checkpoint()`` every round.
    Returns (node, component).
    """
    und = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
    und = und.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct().checkpoint()
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.withColumn("label", F.least(F.col("label"), F.col("node"))).checkpoint()
    while True:
        prop = und.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("nl"))
        new = labels.join(prop.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"), (F.col("nl") < F.col("label")).alias("_chg")
        )
        new = new.checkpoint()
        changed = new.filter(F.col("_chg")).limit(1).count()
        labels = new.drop("_chg")
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def activation_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of who activated configurations on whom (controllers and stations)."""
    a = activations(spark, root)
    edges = a.select(F.col("source_net_id").alias("src"), F.col("net_id").alias("dst"))
    nodes = a.select(F.col("net_id").alias("node")).union(a.select(F.col("source_net_id").alias("node"))).distinct()
    comp = connected_components(edges)
    comp = nodes.join(comp, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    ctrl = a.select(F.col("net_id").alias("node")).distinct().withColumn("is_controller", F.lit(True))
    return (
        comp.join(sizes, "component")
        .join(ctrl, "node", "left")
        .select("node", "component", "component_size", F.coalesce("is_controller", F.lit(False)).alias("is_controller"))
    )


def syslog_log_records(entries: DataFrame, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Classified logger records in the unified log-record layout with typed attributes."""
    c = classified(entries, with_captures=True)
    types = F.coalesce(F.col("types"), F.array().cast("array<string>"))
    base = F.create_map(
        F.lit("event.name"), REC.s_attr(F.lit(REC.LOGGER_EVENT)),
        F.lit("ads.event.source"), REC.s_attr(F.lit("twincat")),
        F.lit("ads.logger.sender"), REC.s_attr(F.col("sender")),
        F.lit("ads.logger.sender_port"), REC.i_attr(F.col("sender_port")),
        F.lit("tclogger_matched"), REC.b_attr(F.col("matched")),
    )
    with_types = F.when(F.size(types) > 0, F.map_concat(base, F.create_map(F.lit("ads.logger.types"), REC.s_attr(F.array_join(types, "|"))))).otherwise(base)
    cls = F.create_map(F.lit("tclogger_pattern"), REC.s_attr(F.col("pattern")), F.lit("tclogger_category"), REC.s_attr(F.col("category")))
    caps = F.map_from_entries(F.transform(F.col("caps"), lambda x: F.struct(x["attribute"], REC.s_attr(x["value"]))))
    attrs = F.when(F.col("matched"), F.map_concat(with_types, cls, caps)).otherwise(with_types)
    return c.select(
        F.lit(service).alias("service_name"),
        "net_id",
        F.lit(REC.SCOPE_LOGGER).alias("scope"),
        F.lit("logger").alias("record_source"),
        "ts",
        "observed_ts",
        ts_nanos(F.col("ts")).alias("time_unix_nano"),
        "severity_number",
        "severity_text",
        F.col("message").alias("body"),
        attrs.alias("attributes"),
    )


def syslog_ingest(spark: SparkSession, root: str, service: str = REC.DEFAULT_SERVICE) -> DataFrame:
    """Batch job: classified logger records to the log table, unmatched-shape triage to its own table."""
    from plantlake.sinks import read_back, table_location, write_by_day, write_table

    entries = sources.syslog_entries(spark, root)
    records = syslog_log_records(entries, service)
    path = table_location(spark, "syslog_ingest", "log_records")
    schema = write_by_day(records, path)
    # the triage reads the written records, so the rule tests run once per job
    written = read_back(spark, path, REC.LOG_COLUMNS, schema)
    unmatched = written.select(
        "net_id", "ts", F.col("body").alias("message"), F.col("attributes")["tclogger_matched"]["b"].alias("matched")
    )
    write_table(shape_triage(unmatched), table_location(spark, "syslog_ingest", "unmatched_shapes"))
    return written


def approx_message_shape_heavy_hitters(spark: SparkSession, root: str, support: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Message shapes holding at least ``support`` of all entries, from mergeable Misra-Gries summaries."""
    from plantlake.operators.sketches import heavy_hitters

    e = sources.syslog_entries(spark, root).select(C.message_shape(F.col("message")).alias("shape"))
    return heavy_hitters(e, "shape", support, error)


def message_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Category predictions for held-out matched messages and for unmatched messages.

    Distinct matched messages whose length is divisible by 5 are held out;
    the rest train a text classifier that sees only the message text.
    """
    from plantlake.operators import category_model as M

    c = classified(sources.syslog_entries(spark, root)).select("message", "matched", "category").distinct()
    matched = c.filter("matched").select("message", "category").distinct()
    holdout = F.length("message") % 5 == 0
    model = M.fit(matched.filter(~holdout))
    held = matched.filter(holdout).select("message", F.lit("holdout").alias("split"), F.col("category").alias("label"))
    unmatched = c.filter(~F.col("matched")).select("message", F.lit("unmatched").alias("split"), F.lit(None).cast("string").alias("label")).distinct()
    return M.predict(model, held.unionByName(unmatched)).select("message", "split", "label", "predicted")


# Reference SQL (DuckDB, whose regex engine reads the catalogue expressions natively),
# used by the tests to check the Spark plans above.

def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _classified_cte() -> str:
    rules = C.catalogue()
    tests = []
    for k, r in enumerate(rules):
        cond = f"message = {_sql_text(r.text)}" if r.kind == "equals" else f"regexp_matches(message, {_sql_text(r.text)})"
        tests.append(f"CASE WHEN {cond} THEN {k} END")
    patterns = ", ".join(_sql_text(r.pattern) for r in rules)
    categories = ", ".join(_sql_text(r.category) for r in rules)
    return f"""e AS (SELECT DISTINCT * FROM syslog_entries),
h AS (SELECT *, list_filter([{", ".join(tests)}], lambda x: x IS NOT NULL) AS hits FROM e),
c AS (
  SELECT *, len(hits) > 0 AS matched,
    CASE WHEN len(hits) > 0 THEN [{patterns}][hits[-1] + 1] END AS pattern,
    CASE WHEN len(hits) > 0 THEN [{categories}][hits[-1] + 1] END AS category,
    CASE WHEN list_contains(types, 'error') THEN 'ERROR' WHEN list_contains(types, 'warning') THEN 'WARN' ELSE 'INFO' END AS severity_text
  FROM h)"""


def _captures_sql(select: str = "net_id, ts, message, pattern, attribute, value") -> str:
    branches = []
    for k, r in enumerate(C.catalogue()):
        names = "[" + ", ".join(_sql_text(g) for g in r.groups) + "]"
        for g in r.groups:
            branches.append(
                f"SELECT net_id, ts, observed_ts, sender, sender_port, types, message, pattern, {k} AS rule, "
                f"{_sql_text(g)} AS attribute, struct_extract(regexp_extract(message, {_sql_text(r.text)}, {names}), {_sql_text(g)}) AS value "
                f"FROM c WHERE list_contains(hits, {k})"
            )
    union = "\nUNION ALL\n".join(branches)
    return f"""WITH {_classified_cte()},
x AS ({union})
SELECT {select} FROM x
QUALIFY row_number() OVER (PARTITION BY net_id, ts, observed_ts, sender, sender_port, types, message, attribute ORDER BY rule) = 1"""


SYSLOG_SEVERITY_SQL = """
SELECT net_id, ts, observed_ts, sender, message,
  CASE WHEN list_contains(types, 'error') THEN 17 WHEN list_contains(types, 'warning') THEN 13 ELSE 9 END AS severity_number,
  CASE WHEN list_contains(types, 'error') THEN 'ERROR' WHEN list_contains(types, 'warning') THEN 'WARN' ELSE 'INFO' END AS severity_text
FROM (SELECT DISTINCT * FROM syslog_entries)
"""

CLASSIFY_SYSLOG_SQL = f"WITH {_classified_cte()}\nSELECT net_id, ts, message, matched, pattern, category, severity_text FROM c"

CLASSIFY_CAPTURES_SQL = _captures_sql()

UNMATCHED_MESSAGE_SHAPES_SQL = f"""WITH {_classified_cte()},
s AS (
  SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS shape, count(*) AS messages, count(DISTINCT net_id) AS controllers,
    min(ts) AS first_ts, max(ts) AS last_ts
  FROM c WHERE NOT matched GROUP BY 1
  ORDER BY messages DESC, shape LIMIT 50)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, shape) AS INTEGER) AS rank, shape, messages, controllers, first_ts, last_ts FROM s
"""

CATEGORY_SEVERITY_DAILY_SQL = f"""WITH {_classified_cte()}
SELECT net_id, DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER) AS day,
  coalesce(category, 'unmatched') AS category, severity_text, count(*) AS messages
FROM c GROUP BY ALL
"""

ACTIVATION_AUDIT_SQL = f"""WITH {_classified_cte()},
a AS (
  SELECT net_id, ts, message,
    regexp_extract(message, {_sql_text(C.catalogue()[5].text)}, 1) AS source_host,
    regexp_extract(message, {_sql_text(C.catalogue()[5].text)}, 2) AS source_net_id,
    regexp_extract(message, {_sql_text(C.catalogue()[5].text)}, 3) AS "user"
  FROM c WHERE pattern = 'activate_configuration')
SELECT net_id, ts, row_number() OVER w AS activation_no, source_host, source_net_id, "user", lag("user") OVER w AS previous_user
FROM a WINDOW w AS (PARTITION BY net_id ORDER BY ts, message)
"""


def _capture_sql(rule_pattern: str, group: str) -> str:
    r = next(x for x in C.catalogue() if x.pattern == rule_pattern)
    names = "[" + ", ".join(_sql_text(g) for g in r.groups) + "]"
    return f"struct_extract(regexp_extract(message, {_sql_text(r.text)}, {names}), {_sql_text(group)})"


SYSLOG_RECORDS_SQL = """
SELECT 'plant-collector' AS service_name, net_id, 'receiver/logs/tclogger' AS scope, ts, observed_ts, message AS body,
  CASE WHEN list_contains(types, 'error') THEN 17 WHEN list_contains(types, 'warning') THEN 13 ELSE 9 END AS severity_number,
  CASE WHEN list_contains(types, 'error') THEN 'ERROR' WHEN list_contains(types, 'warning') THEN 'WARN' ELSE 'INFO' END AS severity_text,
  CASE WHEN len(coalesce(types, [])) > 0
    THEN MAP {'event.name': 'ads.twincat.logger', 'ads.event.source': 'twincat', 'ads.logger.sender': sender,
              'ads.logger.sender_port': CAST(sender_port AS VARCHAR), 'ads.logger.types': array_to_string(types, '|')}
    ELSE MAP {'event.name': 'ads.twincat.logger', 'ads.event.source': 'twincat', 'ads.logger.sender': sender,
              'ads.logger.sender_port': CAST(sender_port AS VARCHAR)} END AS attributes
FROM (SELECT DISTINCT * FROM syslog_entries)
"""

MESSAGE_BURSTS_SQL = f"""WITH {_classified_cte()},
o AS (SELECT *, coalesce(category, 'unmatched') AS cat,
        lag(ts) OVER (PARTITION BY net_id ORDER BY ts, observed_ts, sender, sender_port, message) AS prev FROM c),
r AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 5000000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY net_id ORDER BY ts, observed_ts, sender, sender_port, message ROWS UNBOUNDED PRECEDING) AS run FROM o),
g AS (SELECT net_id, run, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS messages,
        count(*) FILTER (WHERE severity_text = 'ERROR') AS errors, count(*) FILTER (WHERE pattern = 'logger_throttled') AS throttled
      FROM r GROUP BY net_id, run HAVING count(*) >= 20),
t AS (SELECT net_id, run, cat, count(*) AS n FROM r GROUP BY net_id, run, cat
      QUALIFY row_number() OVER (PARTITION BY net_id, run ORDER BY n DESC, cat) = 1)
SELECT g.net_id, start_ts, end_ts, messages, errors, throttled, t.cat AS top_category FROM g JOIN t USING (net_id, run)
"""

AXIS_ERROR_TOP_SQL = f"""WITH {_classified_cte()},
x AS (
  SELECT net_id, ts, message, pattern,
    coalesce(CASE pattern WHEN 'drive_c1d_error' THEN {_capture_sql('drive_c1d_error', 'tclogger_axis_id')}
      WHEN 'axis_invalid_io_data' THEN {_capture_sql('axis_invalid_io_data', 'tclogger_axis_id')}
      WHEN 'axis_drive_state_change' THEN {_capture_sql('axis_drive_state_change', 'tclogger_axis_id')}
      WHEN 'uasv_axis_status' THEN {_capture_sql('uasv_axis_status', 'tclogger_axis_id')}
      WHEN 'axis_generic_error' THEN {_capture_sql('axis_generic_error', 'tclogger_axis_id')} END, NULL) AS axis_id_s,
    CASE pattern WHEN 'drive_c1d_error' THEN {_capture_sql('drive_c1d_error', 'tclogger_axis')}
      WHEN 'axis_invalid_io_data' THEN {_capture_sql('axis_invalid_io_data', 'tclogger_axis')}
      WHEN 'axis_drive_state_change' THEN {_capture_sql('axis_drive_state_change', 'tclogger_axis')}
      WHEN 'axis_generic_error' THEN {_capture_sql('axis_generic_error', 'tclogger_axis')} END AS axis
  FROM c WHERE category = 'motion'),
g AS (
  SELECT net_id, CAST(axis_id_s AS BIGINT) AS axis_id, count(*) AS faults, count(DISTINCT pattern) AS patterns, max(ts) AS last_ts,
    min({{'a': -epoch_us(ts), 'm': message, 'x': axis}}) FILTER (WHERE axis IS NOT NULL) AS latest
  FROM x WHERE axis_id_s IS NOT NULL GROUP BY net_id, CAST(axis_id_s AS BIGINT))
SELECT net_id, axis_id, CAST(row_number() OVER (PARTITION BY net_id ORDER BY faults DESC, axis_id) AS INTEGER) AS rank,
  latest.x AS axis, faults, patterns, last_ts
FROM g QUALIFY rank <= 10
"""

EXCEPTION_TASKS_SQL = f"""WITH {_classified_cte()},
x AS (
  SELECT net_id, ts, message, {_capture_sql('plc_exception', 'tclogger_plc_application')} AS plc_application,
    {_capture_sql('plc_exception', 'tclogger_task')} AS task, lower({_capture_sql('plc_exception', 'tclogger_exception_code')}) AS exception_code,
    {_capture_sql('plc_exception', 'tclogger_exception_reason')} AS reason, {_capture_sql('plc_exception', 'tclogger_rip')} AS rip
  FROM c WHERE pattern = 'plc_exception')
SELECT net_id, plc_application, task, exception_code, count(*) AS exceptions, count(DISTINCT reason) AS reasons,
  min(ts) AS first_ts, max(ts) AS last_ts, min({{'a': -epoch_us(ts), 'm': message, 'r': rip}}).r AS last_rip
FROM x GROUP BY ALL
"""

ERROR_CODE_FREQUENCY_SQL = f"""WITH caps AS ({_captures_sql("net_id, ts, observed_ts, sender, sender_port, types, message, pattern, attribute, value")}),
k AS (SELECT DISTINCT net_id, ts, observed_ts, sender, sender_port, types, message, pattern,
        regexp_replace(upper(value), '^0X', '') AS code
      FROM caps WHERE attribute IN ('tclogger_code', 'tclogger_error_code', 'tclogger_exception_code'))
SELECT pattern, code, count(*) AS messages, count(DISTINCT net_id) AS controllers, min(ts) AS first_ts, max(ts) AS last_ts
FROM k GROUP BY pattern, code
"""
