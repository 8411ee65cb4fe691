"""Streaming ingest of landed API pages: a fetch run is emitted once its end page has landed
and no page up to the end failed; the pages of failed runs go to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import RAW_SCHEMAS
from strata.sources import api_pages as P
from strata.streaming.landed import FILE, ROW, LandedStore, landed_stream, run_to_completion

PAGES = RAW_SCHEMAS["api_pages"]
PAGE_COLUMNS = [f.name for f in PAGES.fields]
RUN_SLICE = ["endpoint", "run_id"]


def emitted_records(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of complete clean runs, pages of failed runs) from the landed pages of some runs."""
    parsed = P.parse_pages(pages.select(*PAGE_COLUMNS))
    bounds = P.run_bounds(parsed)
    clean = bounds.where(F.col("complete") & ~F.col("failed"))
    records = P.run_records(parsed, clean).select(
        "run_id", "endpoint", "position",
        P.text_of(F.try_element_at(F.col("record"), F.lit("oid"))).alias("oid"))
    failed = pages.join(bounds.where("failed").select(*RUN_SLICE), RUN_SLICE, "left_semi")
    return records, failed


def stream_page_ingest(spark: SparkSession, landing_glob: str, output: str, quarantine: str,
                       store: str, checkpoint: str) -> None:
    """Keep `output` (records per emitted run) and `quarantine` (pages of failed runs) current."""
    stream = landed_stream(spark, landing_glob, PAGES)
    landed = LandedStore(spark, store, RUN_SLICE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        landed.add(batch.select(*PAGE_COLUMNS, FILE, ROW))
        touched = batch.select(*RUN_SLICE).distinct()
        records, failed = emitted_records(landed.rows(touched))
        for df, path in ((records, output), (failed.select(*PAGE_COLUMNS), quarantine)):
            (df.hint("rebalance", *RUN_SLICE).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy(*RUN_SLICE).parquet(path))

    run_to_completion(stream, handle, checkpoint)


def emitted(spark: SparkSession, output: str, quarantine: str) -> DataFrame:
    """Records of complete, clean runs; a run emitted before one of its pages failed is held back."""
    failed = spark.read.schema(PAGES).parquet(quarantine).select(*RUN_SLICE).distinct()
    return spark.read.parquet(output).join(failed, RUN_SLICE, "left_anti").select("run_id", "endpoint", F.col("position").cast("long"), "oid")
