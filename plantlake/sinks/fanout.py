"""Delivery of one table of log records to several sinks, each at its own pace."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlake.sources import path_exists

log = logging.getLogger(__name__)


@dataclass
class Sink:
    """A destination under ``path`` that remembers, on its own, up to which capture time it has taken records.

    ``write(records, folder)`` stores records in a new folder, ``read(folders)``
    gives them back.  A small file per delivery names its folder; what a failed
    attempt left behind is named by none and never read.
    """

    spark: SparkSession
    path: str
    write: Callable[[DataFrame, str], None]
    read: Callable[[list[str]], DataFrame]

    def _deliveries(self) -> list:
        commits = f"{self.path}/commits"
        return self.spark.read.schema("folder string, until timestamp").parquet(commits).collect() if path_exists(self.spark, commits) else []

    def take(self, records: DataFrame, until: dt.datetime) -> None:
        """Store the records observed before ``until`` that this sink doesn't have yet."""
        taken = max((d.until for d in self._deliveries()), default=None)
        if taken is not None and taken >= until:
            return
        new = records.filter(F.col("observed_ts") < F.lit(until))
        folder = f"{self.path}/{uuid.uuid4().hex}"
        self.write(new if taken is None else new.filter(F.col("observed_ts") >= F.lit(taken)), folder)
        self.spark.createDataFrame([(folder, until)], "folder string, until timestamp").coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def records(self) -> DataFrame:
        return self.read([d.folder for d in self._deliveries()])


def deliver(records: DataFrame, sinks: Mapping[str, Sink], ends: Sequence[dt.datetime], outages: Collection[tuple[str, int]] = ()) -> None:
    """Send ``records`` in deliveries that end at ``ends``.

    A sink that fails, or is named with the delivery in ``outages``, is left
    behind while the others go on; the next delivery that it takes brings what
    it missed.  After the last one a sink that still fails raises its error.
    """
    for number, end in enumerate(ends):
        for name, sink in sinks.items():
            if (name, number) in outages:
                continue
            try:
                sink.take(records, end)
            except Exception:
                log.warning("sink %s did not take delivery %s", name, number, exc_info=True)
    for sink in sinks.values():
        if ends:
            sink.take(records, ends[-1])
