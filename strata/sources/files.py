"""Loading loose files: newline-delimited JSON with a detected schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_inferred(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Newline-delimited JSON with a schema detected from the data.

    Detection reads the data once (or the sampled fraction) before the load; a field whose
    values mix numbers and text is detected as text.
    """
    return spark.read.option("samplingRatio", sampling_ratio).json(path)
