"""Versioned state tables, per-batch outputs, provisional outputs and the bounded run of a stream.

Captures arrive out of order, so an ordered stream holds rows back until the
newest one is more than the lateness past them.  When the available input has
been processed, the rows still waiting are used too, but only provisionally:
their output is stored under the version of the state it was made from, and the
state itself keeps them waiting.  Once a later micro-batch writes a newer
state, the provisional rows of the old one are no longer read, so a stream that
is stopped and resumed neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantlake.sinks import table_location


def job_root(spark: SparkSession, job: str, source_root: str) -> str:
    """Folder of one streaming job over one capture folder (so different inputs never share a checkpoint)."""
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return table_location(spark, "streams", f"{job}-{tag}")


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers of the ``v=<n>`` folders under ``path`` (listed, so empty versions count)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            out.append(int(name[2:]))
    return out


def latest_version(spark: SparkSession, root: str, name: str, before_version: int | None = None) -> int | None:
    """Newest version (the id of the micro-batch that wrote it) of a state table, if any."""
    vs = [v for v in _versions(spark, f"{root}/state/{name}") if before_version is None or v < before_version]
    return max(vs) if vs else None


def read_state(spark: SparkSession, root: str, name: str, before_version: int | None, schema: T.StructType) -> DataFrame:
    """Latest version of a state table, strictly before ``before_version`` if given (empty when none).

    A repeated micro-batch therefore starts from the same state as its first attempt.
    """
    v = latest_version(spark, root, name, before_version)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/state/{name}/v={v}")


def write_state(df: DataFrame, root: str, name: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/state/{name}/v={int(version)}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int | str) -> None:
    """Write one micro-batch's rows of an output table, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id}")


def _provisional_path(spark: SparkSession, root: str, table: str, state: str) -> str:
    return f"{root}/provisional/{table}/state={latest_version(spark, root, state)}"


def write_provisional(df: DataFrame, root: str, table: str, state: str) -> None:
    """Store the output of rows still waiting, for the newest version of the table ``state``."""
    path = _provisional_path(df.sparkSession, root, table, state)
    if not _fs_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)


def read_provisional(spark: SparkSession, root: str, table: str, state: str) -> DataFrame:
    """The provisional rows of an output table for the newest version of the table ``state``."""
    return spark.read.parquet(_provisional_path(spark, root, table, state))


def read_with_provisional(spark: SparkSession, root: str, table: str, state: str, columns: list[str]) -> DataFrame:
    """All batches of an output table and the provisional rows of the newest state."""
    rows = read_provisional(spark, root, table, state).select(*columns)
    if _fs_exists(spark, f"{root}/{table}"):
        rows = spark.read.parquet(f"{root}/{table}").select(*columns).unionByName(rows)
    return rows


def split_by_lateness(arrived: DataFrame, waiting: DataFrame, clock: DataFrame, keys: list[str], lateness_s: float):
    """(released, still waiting, late, new clock) of one micro-batch; the clock is the greatest ts seen per key.

    A row is late when earlier micro-batches had already moved its key's clock
    more than the lateness past it; the order inside a micro-batch means nothing.
    """
    lateness = F.expr(f"INTERVAL {int(lateness_s)} SECONDS")
    arrived = arrived.distinct().join(clock, keys, "left")
    is_late = F.coalesce(F.col("ts") < F.col("max_ts") - lateness, F.lit(False))
    late = arrived.filter(is_late).drop("max_ts")
    fresh = arrived.filter(~is_late).drop("max_ts")
    clock = clock.unionByName(fresh.select(*keys, F.col("ts").alias("max_ts"))).groupBy(*keys).agg(F.max("max_ts").alias("max_ts"))
    pool = waiting.unionByName(fresh).distinct().join(clock, keys)
    ready = F.col("ts") < F.col("max_ts") - lateness
    return pool.filter(ready).drop("max_ts"), pool.filter(~ready).drop("max_ts"), late, clock


def since_release(rows: DataFrame, released: DataFrame, keys: list[str]) -> DataFrame:
    """Rows at or after the first released row of their key; earlier ones were written by earlier micro-batches."""
    start = released.groupBy(*keys).agg(F.min("ts").alias("_start"))
    return rows.join(start, keys).filter(F.col("ts") >= F.col("_start")).select(*rows.columns)


def read_output(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All batches of an output table (empty when nothing was written)."""
    path = f"{root}/{table}"
    if not _fs_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run_available(stream: DataFrame, process, root: str, name: str) -> None:
    """Process everything available now in micro-batches, then stop (checkpoint under ``root``)."""
    q = (
        stream.writeStream.queryName(name)
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
