"""Attribute sets of log slots: decoded once per slot, and slots without a key give no row."""

from plantlake.plans import ring_queries as Q


def filters(plan):
    """Conditions of all filters in a logical plan."""
    own = [plan.condition().toString()] if plan.nodeName() == "Filter" else []
    return own + [c for i in range(plan.children().size()) for c in filters(plan.children().apply(i))]


def test_no_filter_decodes_attributes(spark, sf001):
    conditions = filters(Q.log_attribute_map(spark, sf001)._jdf.queryExecution().optimizedPlan())
    assert conditions and not any("ads.source" in c for c in conditions)


def test_slots_without_a_key_give_no_row(spark, monkeypatch):
    attribute = "struct<key:string,t:string,s:string,b:boolean,i:bigint,d:double>"
    value = lambda key, s: (key, "string", s, None, None, None)
    cases = [("", []), ("", None), ("", [value("", "x")]), (None, []), ("main", []), ("", [value("a", "1"), value("a", "2")]), ("main", [value("ads.source", "own")])]
    slots = spark.createDataFrame([("1.1", "ring", 0, 0, i, *c) for i, c in enumerate(cases)], f"net_id string, symbol string, epoch int, snap_seq bigint, abs_index bigint, source string, attrs array<{attribute}>")
    monkeypatch.setattr(Q, "decoded_log_slots", lambda *_: slots)
    got = Q.log_attribute_map(spark, "").select("abs_index", "key", "s").collect()
    assert sorted(map(tuple, got)) == [(4, "ads.source", "main"), (5, "a", "2"), (6, "ads.source", "own")]
