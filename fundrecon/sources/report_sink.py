"""Publishing the daily Open and Closed lists under their run date.

Layout: ``<root>/as_of=<yyyy-MM-dd>/<attempt>/open`` and ``/closed``.  After
both lists of an attempt are written, a marker ``_published/<yyyy-MM-dd>``
names the attempt.  Only the marker makes a date published: a run that died
before it leaves an attempt nobody reads, and the next run starts a new one.
The newest published date is the current report.  Retired reports and dead
attempts are left in place for the storage's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundrecon.sources.store import _FileSystem


class ReportStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FileSystem(spark, self.root)

    def _marker(self, as_of: dt.date) -> str:
        return f"{self.root}/_published/{as_of.isoformat()}"

    def is_published(self, as_of: dt.date) -> bool:
        return self._fs.exists(self._marker(as_of))

    def current(self) -> dt.date | None:
        """The newest published run date; every earlier report is retired."""
        names = self._fs.files(f"{self.root}/_published")
        dates = [dt.date.fromisoformat(n) for n in names if len(n) == 10]
        return max(dates) if dates else None

    def publish(self, open_rows: DataFrame, closed_rows: DataFrame, as_of: dt.date) -> bool:
        """Write both lists for ``as_of``; returns False if that date was already published."""
        if self.is_published(as_of):
            return False
        attempt = f"as_of={as_of.isoformat()}/{uuid.uuid4().hex[:12]}"
        for part, df in (("open", open_rows), ("closed", closed_rows)):
            df.write.mode("errorifexists").parquet(f"{self.root}/{attempt}/{part}")
        return self._fs.write_new(self._marker(as_of), attempt)

    def read(self, part: str, as_of: dt.date | None = None) -> DataFrame:
        as_of = as_of or self.current()
        attempt = as_of and self._fs.read_text(self._marker(as_of))
        if not attempt:
            raise FileNotFoundError(f"no report published under {self.root} for {as_of}")
        return self.spark.read.parquet(f"{self.root}/{attempt}/{part}")
