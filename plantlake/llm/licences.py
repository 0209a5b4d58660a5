"""Licence notices found by comparing runs of words with licence templates.

Texts and templates are normalised to lower-case words.  A run of about a
template's size matches it when the Dice coefficient of their word-bigram sets
is high enough.  That needs a share of the template's bigrams close together:
only where a text has them is a run compared, wherever lines break and however
long the text is.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.llm.licence_texts import TEMPLATES
from plantlake.sources import table_path

RUN = "array<struct<start:int,apart:double,size:int,licence:string,stop:int>>"

# Adds the current run of a fold over runs to the best ones, one per licence.
CLOSE = """concat(
    filter(acc.best, b -> b.licence <> acc.at.licence OR b.apart <= acc.at.apart),
    filter(array(acc.at), a -> NOT exists(acc.best, b -> b.licence = a.licence AND b.apart <= a.apart)))"""
# Runs that start in the first half of another are about the same notice, which names its closest licence.
BEST = f"""aggregate(
    slice(runs, 2, size(runs)),
    named_struct('best', CAST(array() AS {RUN}), 'at', runs[0]),
    (acc, r) -> CASE
        WHEN r.start > (acc.at.start + acc.at.stop) / 2 THEN named_struct('best', {CLOSE}, 'at', r)
        WHEN r.apart < acc.at.apart THEN named_struct('best', acc.best, 'at', r)
        ELSE acc END,
    acc -> {CLOSE})"""


def template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _one_of(grams: list[str]) -> str:
    return "(" + ", ".join(f"'{g}'" for g in sorted(set(grams))) + ")"  # letters, digits and spaces only


def matching_runs(licence: str, template: str, min_dice: float) -> str:
    """SQL for the runs of a text that match the template, from its bigrams ``grams`` and the known ones, ``hits``.

    A run starts at a bigram of the template and ends at the last one within
    the template's length.  ``apart`` is one minus the Dice coefficient;
    ``size`` is negative, so that the longer of equal matches sorts first.
    """
    grams = template_bigrams(template)
    n, width = len(set(grams)), len(grams)
    need = math.ceil(min_dice * n / (2 - min_dice) - 1e-9)  # fewer shared bigrams cannot reach min_dice
    shared = "size(array_distinct(transform(run, y -> y.g)))"
    inside = "size(array_distinct(slice(grams, run[0].p + 1, run[size(run) - 1].p - run[0].p + 1)))"
    found = f"named_struct('start', run[0].p, 'apart', 1 - 2D * {shared} / ({n} + {inside}), 'size', -{shared}, 'licence', '{licence}', 'stop', run[size(run) - 1].p)"
    dense = f"filter(sequence(0, size(m) - {need}), i -> m[i + {need - 1}].p - m[i].p < {width})"
    runs = f"transform({dense}, i -> filter(slice(m, i + 1, {width}), y -> y.p < m[i].p + {width}))"
    matches = f"filter(transform({runs}, run -> {found}), r -> r.apart <= {1 - min_dice + 1e-9}D)"
    # the array of one element names the template's own hits, so that they are looked up once
    own = f"filter(hits, x -> x.g IN {_one_of(grams)})"
    return f"flatten(transform(array({own}), m -> CASE WHEN size(m) >= {need} THEN {matches} ELSE CAST(array() AS {RUN}) END))"


def licence_notices(docs: DataFrame, templates=TEMPLATES, min_dice: float = 0.8) -> DataFrame:
    """Best matching run of words per document and licence: (doc_id, licence, dice, notice).

    ``notice`` is the run in normalised words; among equal scores the first in
    the text counts.  A notice names one licence, the closest.  Documents without
    a match, null and empty texts have no row.  A null id is a group of its own,
    and rows that repeat an id share theirs.
    """
    known = _one_of([g for _, text in templates for g in template_bigrams(text)])
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    worded = docs.filter("text is not null").select("doc_id", words.alias("words"))
    paired = worded.withColumn("grams", F.expr("zip_with(words, slice(words, 2, size(words)), (a, b) -> a || ' ' || b)"))
    hits = paired.withColumn("hits", F.expr(f"filter(transform(grams, (g, i) -> CASE WHEN g IN {known} THEN named_struct('p', i, 'g', g) END), x -> x IS NOT NULL)"))
    runs = hits.withColumn("runs", F.array_sort(F.concat(*[F.expr(matching_runs(name, text, min_dice)).cast(RUN) for name, text in templates])))
    # the outer form, as the plain one would have all of the above computed a second time, in a filter on its input
    found = runs.select("doc_id", "words", F.explode_outer(F.expr(f"CASE WHEN size(runs) > 0 THEN {BEST} END")).alias("f")).filter("f IS NOT NULL")
    notice = F.expr("array_join(slice(words, f.start + 1, f.stop - f.start + 2), ' ')")
    rows = found.select("doc_id", F.col("f.licence").alias("licence"), F.struct(F.col("f.apart").alias("apart"), notice.alias("notice")).alias("b"))
    return rows.groupBy("doc_id", "licence").agg(F.min("b").alias("b")).select("doc_id", "licence", (1 - F.col("b.apart")).alias("dice"), F.col("b.notice").alias("notice"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
