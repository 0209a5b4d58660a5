"""Templates of log messages: every message fits its template, and values are told from fixed words."""

import os
import re

import pytest
from pyspark.sql import functions as F

from plantlake.operators import classify as C
from plantlake.operators import templates as T
from plantlake.plans.syslog_queries import classify_syslog, distinct_entries
from plantlake.plans.template_queries import message_templates


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_templates_cover_the_log(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = sorted(message_templates(spark, root).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    rules = [re.compile(r["expression"][:-1] + r"\Z") for r in rows]
    outside = [re.sub(r"\(\?P<field_\d+>\(\?s:\.[+*]\)\)", "\n", r["expression"]) for r in rows]
    assert all(re.search(r"[^\W\d_]{3}", text) for text in outside)

    entries = distinct_entries(spark, root).select("net_id", "ts", "message").collect()
    first = {m: next(i for i, rule in enumerate(rules) if rule.match(m)) for m in {e["message"] for e in entries}}
    of = [[] for _ in rows]
    for e in entries:
        of[first[e["message"]]].append(e)
    for r, mine in zip(rows, of, strict=True):
        assert (r["messages"], r["controllers"]) == (len(mine), len({e["net_id"] for e in mine})) and mine
        assert (r["first_ts"], r["last_ts"]) == (min(e["ts"] for e in mine), max(e["ts"] for e in mine))
    assert sum(sorted((r["messages"] for r in rows), reverse=True)[:150]) >= 0.95 * len(entries)

    matched = classify_syslog(spark, root).filter("matched").select("message", "pattern").collect()
    assert sum(rows[first[m["message"]]]["pattern"] == m["pattern"] for m in matched) >= 0.95 * len(matched)


def learn(spark, texts):
    messages = spark.createDataFrame([(t,) for t in texts], "message string").groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    return {r["message"]: r["template"].replace(T.FIELD, "*") for r in T.message_templates(messages).collect()}


def test_values_without_digits_become_fields(spark):
    # invented messages: names and states vary as words, a phrase repeats
    names, states = ["Saw", "Left Arm", "Press", "Oven", "Belt"], ["open", "closed", "stuck"]
    texts = [f"Valve of {n} reports {s} position" for n in names for s in states] * 4
    texts += [f"User {n} left station {k}" for n in names for k in range(8)]
    texts += ["Alarm " + "pump dry; " * k + "now" for k in range(3, 30)]
    got = learn(spark, texts)
    assert got["Valve of Left Arm reports stuck position"] == "Valve of * reports * position"
    assert got["User Oven left station 7"] == "User * left station *"
    assert {got[t] for t in texts if t.startswith("Alarm")} == {"Alarm *now"}


def test_odd_messages(spark):
    texts = ["", " ", "12 34", "\n", "ERR1234", T.FIELD, "a.b*c (x) [y] {3}", "ends with \\", "C:\\spool\\new $5\nnext line", None]
    got = learn(spark, texts)
    assert set(got) == {t for t in texts if t is not None}
    assert all(got[t] == "*" for t in ("", " ", "12 34", "\n", T.FIELD, "a.b*c (x) [y] {3}"))
    assert "ERR1234" in got["ERR1234"]
    assert learn(spark, []) == {}


def test_expressions_are_rules_of_the_classifier(spark):
    message = "C:\\spool\\$5 is full\\"
    df = spark.createDataFrame([(message,), (message + "\n",)], "message string")
    text = df.select(T.expression(F.lit(message))).first()[0]
    assert re.fullmatch(text, message)
    rule = C.Rule("full", "disk", "regex", text)
    assert [r[0] for r in df.select(C.hits(F.col("message"), [rule])).collect()] == [[0], []]
