"""Approximate answers stay within their stated error; the category model generalises."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex

from plantlake.plans import pull_queries, syslog_queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_heavy_hitters_bounds(spark, root):
    msgs = pq.read_table(os.path.join(root, "syslog_entries.parquet"), columns=["message"]).column(0).to_pylist()
    exact = Counter(regex.sub(r"[0-9]+", "#", m) for m in msgs)
    n = len(msgs)
    got = {r.shape: (r.count_estimate, r.total) for r in syslog_queries.approx_message_shape_heavy_hitters(spark, root).collect()}
    for shape, c in exact.items():
        if c >= 0.01 * n:
            assert shape in got
        if c < 0.005 * n:
            assert shape not in got
    for shape, (est, total) in got.items():
        assert total == n
        assert abs(est - exact[shape]) <= 0.005 * n


def test_series_cardinality_within_5_percent(spark, root):
    s = pq.read_table(os.path.join(root, "symbol_samples.parquet"), columns=["net_id", "symbol"]).to_pandas()
    exact = s.groupby("net_id")["symbol"].nunique().to_dict()
    rows = pull_queries.approx_series_cardinality(spark, root).collect()
    for r in rows:
        if r.scope == "controller":
            assert abs(r.estimate - exact[r.net_id]) <= 0.05 * exact[r.net_id]
    fleet = [r for r in rows if r.scope == "fleet"][0]
    bound = pull_queries.subscription_binding(spark, root).select("net_id", "symbol", "name").distinct().count()
    assert abs(fleet.estimate - bound) <= 0.05 * bound


def test_quantiles_rank_error(spark, root):
    from pyspark.sql import functions as F

    b = pull_queries.subscription_binding(spark, root).filter(~F.isnan("value") & (F.abs("value") != float("inf")))
    values = {}
    for r in b.select("name", "value").collect():
        values.setdefault(r.name, []).append(r.value)
    for r in pull_queries.approx_metric_quantiles(spark, root).collect():
        v = sorted(values[r.name])
        n = len(v)
        assert r.points == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            below = sum(1 for y in v if y < x)
            at_or_below = sum(1 for y in v if y <= x)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_category_model_holdout_accuracy(spark, root):
    rows = syslog_queries.message_category_model(spark, root).collect()
    held = [r for r in rows if r.split == "holdout"]
    assert held
    assert sum(r.predicted == r.label for r in held) >= 0.95 * len(held)
    cats = {r.category for r in syslog_queries.classify_syslog(spark, root).filter("matched").select("category").distinct().collect()}
    assert all(r.predicted in cats for r in rows)
