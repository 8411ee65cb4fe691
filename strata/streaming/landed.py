"""Shared pieces of the streaming jobs: reading landed files as a stream, a replay-safe store of
landed rows, and rebuilding the output slices a micro-batch touches.

Every landed row is identified by its source file and its row index within that file. The
store appends each micro-batch's rows partitioned by output slice; reads drop rows seen twice
under the same identity, so a micro-batch re-run after a failure, or a file landed again under
the same name, cannot count twice, while genuinely repeated rows inside the data stay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE, ROW = "_file", "_row"


def landed_stream(spark: SparkSession, landing_glob: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing under `landing_glob`, with their identity."""
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing_glob)
    return stream.select(*[F.col(f.name) for f in schema.fields],
                         F.col("_metadata.file_path").alias(FILE),
                         F.col("_metadata.row_index").alias(ROW))


class LandedStore:
    """Rows landed so far, stored under `path` and partitioned by the output slice columns.

    `add` comes before `rows`: the stored rows are read with the schema they were added with.
    """

    def __init__(self, spark: SparkSession, path: str, slice_cols: Sequence[str],
                 identity: Sequence[str] | None = (FILE, ROW)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.slice_cols = list(slice_cols)
        self.identity = list(identity) if identity else None
        self.schema: T.StructType | None = None

    def add(self, rows: DataFrame) -> None:
        self.schema = rows.schema
        rows.write.mode("append").partitionBy(*self.slice_cols).parquet(self.path)

    def rows(self, touched: DataFrame | None = None) -> DataFrame:
        """Distinct landed rows (by their identity columns, or whole rows when there are none),
        optionally only of the touched slices.

        Each slice is a folder, so those of one micro-batch are few enough to name in a filter;
        the filter prunes the scan to their folders, and a NULL slice matches itself.
        """
        stored = self.spark.read.schema(self.schema).parquet(self.path)
        if touched is not None:
            wanted = touched.select(*self.slice_cols).distinct().collect()
            types = {c: self.schema[c].dataType for c in self.slice_cols}
            keys = [F.struct(*[F.lit(r[c]).cast(types[c]).alias(c) for c in self.slice_cols]) for r in wanted]
            stored = stored.where(F.struct(*self.slice_cols).isin(*keys) if keys else F.lit(False))
        return stored.dropDuplicates(self.identity) if self.identity else stored.dropDuplicates()


def rebuild_slices(spark: SparkSession, batch: DataFrame, store: LandedStore, output: str,
                   rebuild: Callable[[DataFrame], DataFrame]) -> None:
    """Store a micro-batch, then recompute and overwrite every output slice it touched."""
    store.add(batch)
    touched = batch.select(*store.slice_cols).distinct()
    result = rebuild(store.rows(touched))
    (result.hint("rebalance", *store.slice_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*store.slice_cols).parquet(output))


def persisted(handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a micro-batch handler on a cached batch, so its several passes read the landed files
    once; the cache is released when the handler ends."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str) -> None:
    """Process every file present now, then stop; the checkpoint lets a later run resume.

    Each micro-batch is cached while its handler runs (see `persisted`).
    """
    query = (stream.writeStream.foreachBatch(persisted(handler)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def hash_bucket(key: Column, buckets: int) -> Column:
    """A stable bucket number of a key, for partitioning keyed state tables."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
