"""The source mix on repeated and null ids."""

from pyspark.sql import functions as F

from plantlake.llm.mixing import mixed_documents, taken_words


def test_each_row_is_mixed_on_its_own(spark):
    rows = [(None if i % 3 == 0 else i % 7, "ab"[i % 2], i % 40) for i in range(3000)]
    sized = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    got = taken_words(sized, block_words=16).collect()
    assert sorted(map(str, rows)) == sorted(str((r["doc_id"], r["source"], r["size"])) for r in got)
    assert all(r["taken"] <= 2 * r["size"] for r in got)
    for source in "ab":
        mine = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in mine) - mine[0]["target"]) < 0.01 * mine[0]["target"]


def test_documents_without_id_stay_in_the_mix(spark):
    # made-up texts: two thirds have no id, and every tenth row occurs twice
    rows = [(i if i % 3 == 0 else None, f"text {i} " * 20, "ab"[i % 2], "x") for i in range(2000)]
    docs = spark.createDataFrame(rows + rows[::10], "doc_id bigint, text string, source string, _copies string")
    n = docs.count()
    got = mixed_documents(docs, block_words=16)
    assert got.columns == docs.columns
    assert abs(got.count() - 1.5 * n) < 0.05 * n
    assert abs(got.filter("doc_id is null").count() - n) < 0.05 * n
    assert got.groupBy("text").count().agg(F.max("count")).first()[0] <= 4

