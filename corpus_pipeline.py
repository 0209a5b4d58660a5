"""From raw documents to training shards: the stages of the corpus pipeline.

Every stage takes the documents its predecessor kept, as a stored table, and
returns those it keeps with their columns; the last adds shard and slot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from plantlake.llm.decontaminate import clean_documents
from plantlake.llm.jaccard import distinct_documents
from plantlake.llm.mixing import mixed_documents
from plantlake.llm.quality import quality_verdicts
from plantlake.llm.sharding import sharded_documents
from plantlake.sinks import table_location
from plantlake.sources import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a document with a null id is judged by the base rules' columns too."""
    verdicts = quality_verdicts(docs.select("doc_id", "lang", "text"), spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.join(verdicts.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-identical texts."""
    return distinct_documents(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard and slot they are stored in."""
    return sharded_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; each result is stored in a folder of this run."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    run_id = uuid.uuid4().hex
    for number, (name, stage) in enumerate(STAGES):
        path = table_location(spark, "corpus_pipeline", run_id, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
