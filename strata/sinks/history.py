"""Type 2 histories that are kept between runs of a job.

A history is a folder. Every update adds a partition with the versions it closed and those now open,
and then a row to the record of updates, which says up to which run the history goes. Closed versions
never change again, so an update reads only the open ones and the snapshots of the new runs. An
update that was interrupted has no row in the record, and its partition isn't read.
Histories have a single writer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.sinks.runs import RunRecord


class StoredHistory(RunRecord):
    """The history of `key` at `path`, by column check, or by the time in `updated_at` if given.

    `run_time` gives the timestamp of run number 0, 1, 2, ...
    """

    def __init__(self, spark: SparkSession, path: str, key: str | Sequence[str], run_time: Callable[[Column], Column],
                 updated_at: str | None = None, **deletes: bool):
        super().__init__(spark, path)
        self.key, self.run_time = key, run_time
        self.updated_at, self.deletes = updated_at, deletes

    def take(self, snapshots: DataFrame, last_run: int, tracked: Sequence[str]) -> bool:
        """Take in all runs up to `last_run` that the history doesn't know yet, in one pass.

        `snapshots` has a row per key and run (column `run`); rows of known runs are ignored. Returns
        whether there were new runs; if not, nothing is read or written.
        """
        done = self.updates()
        since = done[-1]["last_run"] if done else -1
        if last_run <= since:
            return False
        new = snapshots.where((F.col("run") > since) & (F.col("run") <= last_run)).withColumn("run", F.col("run") - since - 1)
        before = self._versions(done[-1:], True) if done else None
        if self.updated_at:
            versions = H.history_by_timestamp(new, self.key, tracked, self.updated_at, open_versions=before)
        else:
            versions = H.history_by_check(new, self.key, tracked, lambda run: self.run_time(run + since + 1),
                                          last_run - since - 1, open_versions=before, **self.deletes)
        part = self.new_part(last_run)
        versions.withColumn("is_open", F.col(H.VALID_TO).isNull()).write.partitionBy("is_open") \
            .parquet(f"{self.path}/versions/part={part}")
        self.add(last_run, part, versions)
        return True

    def _versions(self, updates: list[dict], is_open: bool) -> DataFrame:
        """Open or closed versions written by some updates, in the columns of the last of them."""
        rows = self.spark.read.schema(f"{updates[-1]['columns']}, part string, is_open boolean").parquet(f"{self.path}/versions")
        return rows.where(F.col("part").isin([u["part"] for u in updates]) & (F.col("is_open") == is_open)).drop("part", "is_open")

    def read(self) -> DataFrame:
        """Every version: the closed ones of all updates and the open ones of the last."""
        done = self.updates()
        if not done:
            raise ValueError(f"no history at {self.path}")
        return self._versions(done, False).unionByName(self._versions(done[-1:], True))
