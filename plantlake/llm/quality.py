"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when a share measured on its text exceeds a
cutoff.  The cutoffs are tightened step by step; per language, an exact binomial
test on labelled good documents must show at every step that all rules together
reject at most a stated share of them, and the last step that passes is used.
Languages with few labels use cutoffs certified on all languages together.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.sources import table_path

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
ORDERING = 5  # one in so many good labels sets the order of the tests
CUTOFFS = {
    "symbol_share": (0.1, 0.2, 0.3, 0.5, 1.0),
    "exclamation_share": (0.2, 0.3, 0.5, 1.0, 1.5),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.4, 0.5),
    "stutter_share": (0.1, 0.2, 0.3, 0.5, 0.7),
}


def _repeat_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs again in the same array."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = F.transform(placed, lambda x: x["h"])
    repeated = F.filter(
        F.arrays_zip(placed.alias("at"), F.concat(F.array(F.lit(None).cast("bigint")), same).alias("before"), F.concat(F.slice(same, 2, F.size(same)), F.array(F.lit(None).cast("bigint"))).alias("after")),
        lambda x: x["at"]["h"].isNotNull() & (x["at"]["h"].eqNullSafe(x["before"]) | x["at"]["h"].eqNullSafe(x["after"])),
    )
    positions = F.array_sort(F.transform(repeated, lambda x: x["at"]["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(positions, start, lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")), lambda a: a["n"])


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of the base rules and the shares that certified rules test.

    A null text counts as empty: all counts 0 and all shares 0.  Columns of
    ``docs`` with the names added here are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    d = docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
    d = d.withColumn("_lines", F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    d = d.withColumn("_hashes", F.transform("_words", lambda x: F.xxhash64(x)))
    near = [lambda i, k=k: F.get(F.col("_hashes"), i + k) for k in range(1, WINDOW)]
    d = d.withColumn(
        "_windows",
        F.when(F.size("_hashes") >= WINDOW, F.transform(F.slice("_hashes", 1, F.greatest(F.size("_hashes") - WINDOW + 1, F.lit(0))), lambda x, i: F.xxhash64(x, *[f(i) for f in near]))).otherwise(F.array().cast("array<bigint>")),
    )
    d = d.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]", ""))).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_repeat_words": F.when(F.size("_windows") == F.size(F.array_distinct("_windows")), F.lit(0)).otherwise(_repeat_words(F.col("_windows"))).cast("bigint"),
        "_exclaim": F.length(body) - F.length(F.replace(body, F.lit("!"), F.lit(""))),
        "_stutter": F.size(F.filter("_hashes", lambda x, i: x == F.get(F.col("_hashes"), i + 1))),
        "_n_lines": F.size("_lines"),
    })
    per_word = lambda c: F.when(F.col("n_words") > 0, F.col(c) / F.col("n_words")).otherwise(F.lit(0.0))
    return d.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "symbol_share": per_word("n_symbols"),
        "exclamation_share": per_word("_exclaim"),
        "stutter_share": per_word("_stutter"),
        "duplicate_line_share": F.when(F.col("_n_lines") > 0, F.col("n_dup_lines") / F.col("_n_lines")).otherwise(F.lit(0.0)),
    }).drop("_words", "_lines", "_hashes", "_windows", "_exclaim", "_stutter", "_n_lines")


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial over n trials with probability p, summed exactly from the term at k downwards."""
    odds = math.log(p) - math.log1p(-p)
    top = F.aggregate(F.sequence(F.lit(0), k), F.lit(0.0), lambda a, i: a + F.when(i > 0, F.log((n - i + 1) / i) + F.lit(odds)).otherwise(F.lit(0.0))) + n * math.log1p(-p)
    step = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def down(a: Column, j: Column) -> Column:
        i = k - j + 1  # from the term at i to the one at i - 1
        term = a["term"] * i / (n - i + 1) * math.exp(-odds)
        return F.struct(term.alias("term"), (a["total"] + term).alias("total"))

    total = F.aggregate(F.when(k > 0, F.sequence(F.lit(1), k)).otherwise(F.array().cast("array<int>")), step, down, lambda a: a["total"])
    return F.when(k >= n, F.lit(1.0)).otherwise(F.exp(top + F.log(total)))


def _tightened(levels: np.ndarray, bad: np.ndarray, good: np.ndarray) -> list[tuple[int, ...]]:
    """Combined cutoffs from the loosest on, each tightening one rule by one cutoff; cheapest gains first.

    Row ``k`` stands for ``bad[k]`` bad and ``good[k]`` good documents that
    exceed the first ``levels[k, r]`` cutoffs of rule ``r``.  A combination
    holds the number of the cutoff in use per rule; one past the last is none.
    """
    sizes = [len(c) for c in CUTOFFS.values()]
    now, path = tuple(sizes), []
    while True:
        new = ~(levels > now).any(axis=1)
        options = []
        for r in range(len(sizes)):
            for i in range(now[r]):
                more = new & (levels[:, r] > i)
                right, wrong = bad[more].sum(), good[more].sum()
                if right > wrong:
                    options.append((wrong / right, -right, -i, r))
        if not options:
            return path
        _, _, i, r = min(options)
        for k in range(now[r] - 1, -i - 1, -1):
            now = (*now[:r], k, *now[r + 1 :])
            path.append(now)


def certified_cutoffs(labelled: DataFrame, stratum: str, good: str, max_false_rejection: float = 0.01, error: float = 0.05) -> dict[str | None, tuple[dict[str, float], bool]]:
    """Cutoff of each rule per stratum, infinite where it does not apply, and whether it is pooled; None has those for all other strata.

    ``labelled`` has ``doc_id``, the measured shares and the boolean column
    ``good``.  Bad documents and a fifth of the good ones, by a hash of the id,
    set the order in which the rules are tightened; the other good ones test
    it.  As testing stops at the first failure, the number of cutoffs costs no
    error probability.  With probability 1 - ``error`` for all at once, the
    rules together reject at most ``max_false_rejection`` of the good
    documents of each stratum that certified its cutoffs itself, and of those
    of all strata for the pooled cutoffs.  Only a stratum with so few good labels
    that no test of its own could pass uses pooled cutoffs, as far as its labels
    do not speak against them.
    """
    level = [sum((F.col(m) > c).cast("int") for c in cuts).alias(f"_{m}") for m, cuts in CUTOFFS.items()]
    ordering = F.pmod(F.xxhash64(F.lit("order"), F.col("doc_id")), F.lit(ORDERING)) == 0
    keys = labelled.select(F.coalesce(F.col(stratum), F.lit("")).alias("_stratum"), F.when(~F.col(good), 0).when(ordering, 1).otherwise(2).alias("_use"), *level)
    # at most a few thousand rows per stratum, however many labels there are
    rows = keys.groupBy(*keys.columns).count().collect()
    none = dict.fromkeys(CUTOFFS, math.inf)
    if not rows:
        return {None: (none, True)}
    names, use, n = np.array([r[0] for r in rows], object), np.array([r[1] for r in rows]), np.array([r["count"] for r in rows])
    levels = np.array([r[2:-1] for r in rows])
    path = _tightened(levels, n * (use == 0), n * (use == 1) * ORDERING)
    strata = {None: use == 2} | {s: (use == 2) & (names == s) for s in sorted(set(names))}
    size = {s: int(n[at].sum()) for s, at in strata.items()}
    wrong = {s: [int(n[at & (levels > cuts).any(axis=1)].sum()) for cuts in path] for s, at in strata.items()}
    tests = [(s, k, w, size[s]) for s in strata for k, w in enumerate(wrong[s]) if w < size[s] * max_false_rejection]
    tail = binomial_tail(F.col("w"), F.col("n"), max_false_rejection)
    frame = labelled.sparkSession.createDataFrame(tests, "s string, k int, w int, n int")
    passed = {(r["s"], r["k"]) for r in frame.filter(tail <= error / len(strata)).collect()}
    until = lambda holds: next((k for k in range(len(path)) if not holds(k)), len(path))
    pooled = until(lambda k: (None, k) in passed)
    decisive = math.log(error / len(strata)) / math.log1p(-max_false_rejection)
    out = {}
    for s in strata:
        is_pooled = s is None or size[s] < decisive
        if is_pooled:
            steps = min(pooled, until(lambda k, s=s: wrong[s][k] <= size[s] * max_false_rejection))
        else:
            steps = until(lambda k, s=s: (s, k) in passed)
        cutoffs = {m: (*map(float, cuts), math.inf)[i] for (m, cuts), i in zip(CUTOFFS.items(), path[steps - 1], strict=True)} if steps else none
        out[s] = cutoffs, is_pooled
    return out


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.01) -> DataFrame:
    """``docs`` without their texts, with counts, ``base_failed``, ``kept`` and ``pooled_cutoffs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is
    ignored).  The language is the stratum, null languages form their own.
    An empty labels table certifies nothing: then only base rules reject.
    ``pooled_cutoffs`` says that the language had too few labels for its own.
    """
    m = measured(docs).drop("text").checkpoint()
    known = labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg((F.min("quality") == 1).alias("_is_good"))
    cuts = certified_cutoffs(m.filter(~F.col("base_failed")).join(known, "doc_id"), "lang", "_is_good", max_false_rejection)
    others, _ = cuts.pop(None)
    # one row per labelled language, as the driver already held them
    table = F.broadcast(docs.sparkSession.createDataFrame([(s, pooled, *c.values()) for s, (c, pooled) in cuts.items()], ", ".join(["_stratum string", "_pooled boolean", *[f"_cut_{c} double" for c in CUTOFFS]])))
    exceeds = F.lit(False)
    for c in CUTOFFS:
        exceeds = exceeds | (F.col(c) > F.coalesce(F.col(f"_cut_{c}"), F.lit(others[c])))
    out = m.join(table, F.coalesce(F.col("lang"), F.lit("")) == F.col("_stratum"), "left")
    verdict = {"kept": ~F.col("base_failed") & ~exceeds, "pooled_cutoffs": F.coalesce("_pooled", F.lit(True))}
    return out.withColumns(verdict).drop("_stratum", "_pooled", *[f"_cut_{c}" for c in CUTOFFS])


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "lang", "text")
    out = quality_verdicts(docs, spark.read.parquet(table_path(root, "labels")))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "pooled_cutoffs", *CUTOFFS)
