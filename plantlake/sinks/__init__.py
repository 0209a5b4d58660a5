"""Table writers for the jobs.

Jobs write Parquet tables under an output root.  The root is read from the
session: ``spark.plantlake.warehouse`` when set, else a ``plantlake`` folder
inside the shared ``spark.checkpoint.dir`` of the cluster.  Every write of a
job replaces its previous output, so a rerun over the same input never
appends twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantlake.functions.timecols import utc_day

WAREHOUSE_CONF = "spark.plantlake.warehouse"
# writer options for rows of up to a few megabytes: readers take up to 4096 rows of a row group at once
LONG_ROWS = {"parquet.block.row.count.limit": "32"}


def output_root(spark: SparkSession) -> str:
    """Folder that holds the job tables, from the session settings."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        ck = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ck:
            raise RuntimeError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder for job output")
        root = ck.rstrip("/") + "/plantlake"
    return root.rstrip("/")


def table_location(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def write_by_day(df: DataFrame, path: str, ts_col: str = "ts", day_col: str = "dt") -> StructType:
    """Write ``df`` partitioned by the UTC date of ``ts_col``, replacing all earlier output; returns its schema."""
    (
        df.withColumn(day_col, utc_day(F.col(ts_col)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_col)
        .parquet(path)
    )
    return df.schema


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as an unpartitioned table, replacing earlier output."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str], schema: StructType | None = None) -> DataFrame:
    """Read a written table and return ``columns`` in that order (partition column dropped).

    A table partitioned by day has no file when it has no row, so it needs the
    ``schema`` that its writer returned.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*columns)
