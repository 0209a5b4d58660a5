"""Fixed-schema readers of the capture tables, as batch or streaming DataFrames.

Captures are stored one Parquet dataset per table under a data folder
(``<root>/<table>.parquet``).  Reading with the declared schema means no
inference pass over the files and a stable plan; Catalyst still prunes the
columns a query does not use and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantlake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one capture table with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one capture table (new files become micro-batches).

    A table stored as a folder is watched as a whole; a table stored as one
    file is watched through its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, fname = path.rpartition("/")
    return reader.option("pathGlobFilter", fname).parquet(folder or ".")


def ring_snapshots(spark, root, ring: str | None = None) -> DataFrame:
    df = read_table(spark, root, "ring_snapshots")
    return df if ring is None else df.filter(df.ring == ring)


def symbol_samples(spark, root) -> DataFrame:
    return read_table(spark, root, "symbol_samples")


def subscriptions(spark, root) -> DataFrame:
    return read_table(spark, root, "subscriptions")


def syslog_entries(spark, root) -> DataFrame:
    return read_table(spark, root, "syslog_entries")


def state_polls(spark, root) -> DataFrame:
    return read_table(spark, root, "state_polls")


def heartbeats(spark, root) -> DataFrame:
    return read_table(spark, root, "heartbeats")


def symbols(spark, root) -> DataFrame:
    return read_table(spark, root, "symbols")


def client_logs(spark, root) -> DataFrame:
    return read_table(spark, root, "client_logs")
