"""Landed API pages: parsing bodies, walking fetch runs and typing records.

A fetch run reads one endpoint from offset 0 in steps of `page_size` and ends at its first page
holding fewer than `page_size` records. Pages are landed first (one row per fetched page), and
everything here works on that landed table with set operations, so a run with a very large
number of pages is never gathered into one task:

- the end of a run is the smallest offset of a short or failed page (a grouped minimum);
- the first missing page is found with an anti join of each page's successor offset;
- records are exploded from the kept pages with their positions.

Bodies are parsed once into Spark's variant type, so each field keeps its JSON kind (number,
text, boolean) until it is cast to the declared type of the raw table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import ENDPOINT_TABLES, RAW_SCHEMAS

RUN_KEYS = ["endpoint", "run_id", "page_size"]
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
NUMBER_FIELD = r'("\w+"\s*:\s*)(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
TABLE_OF_ENDPOINT = dict(ENDPOINT_TABLES)
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


class FailedLoad(RuntimeError):
    """A fetch run holds a failed page before its end; nothing is written."""


def parse_pages(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Landed pages with the parsed body, its records and the record count; by default repeated pages count once.

    The count is 0 for a body without records and NULL for one that is no JSON, as when a
    response was cut off. `raw_records` holds the fields' text as it was sent: a number that is
    wanted as text keeps its digits.
    """
    rows = pages.dropDuplicates() if distinct else pages
    doc = F.try_parse_json(F.col("body"))
    records = F.try_variant_get(doc, "$.records", "array<map<string,variant>>")
    n = F.when(doc.isNotNull(), F.coalesce(F.size(records), F.lit(0)).cast("long"))
    # Spark rewrites numbers that it reads as text (1.50 becomes 1.5), so they are quoted first.
    raw = F.from_json(F.regexp_replace("body", NUMBER_FIELD, '$1"$2"'), "records array<map<string,string>>")["records"]
    return rows.select("run_id", "endpoint", "offset", "page_size", "status", "fetched_at", "body",
                       doc.alias("doc"), records.alias("records"), raw.alias("raw_records"), n.alias("n_records"))


def page_index(pages: DataFrame) -> DataFrame:
    """One row per distinct page without its body: run, offset, size, status and record count."""
    return parse_pages(pages).select("endpoint", "run_id", "offset", "page_size", "status",
                                     "fetched_at", "n_records").distinct()


def broken_page() -> Column:
    """Pages that give no answer: a status other than 200, or a body that cannot be read."""
    return (F.col("status") != 200) | F.col("n_records").isNull()


def run_bounds(parsed: DataFrame, windows: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """Per run: where its walk stops and how it ends.

    `parsed` is `parse_pages` or `page_index` output. Columns: endpoint, run_id, page_size,
    started_at (fetch time of the offset-0 page),
    stop_k (last page index walked), complete (the walk reached an end page or covered the
    window), failed (a page walked is broken), window_lo, window_hi.
    """
    grid = parsed.where(F.when(F.col("page_size") > 0, F.col("offset") % F.col("page_size")) == 0).select(
        *RUN_KEYS, "status", "n_records", "fetched_at",
        (F.col("offset") / F.col("page_size")).cast("long").alias("k"))
    terminal = broken_page() | (F.col("n_records") < F.col("page_size"))
    summary = grid.groupBy(*RUN_KEYS).agg(
        F.min(F.when(terminal, F.col("k"))).alias("end_k"),
        F.min(F.when(F.col("k") == 0, F.col("fetched_at"))).alias("started_at"),
        F.max(F.when(F.col("k") == 0, F.lit(1)).otherwise(F.lit(0))).alias("has_first"))
    present = grid.select(*RUN_KEYS, "k").distinct()
    successors = present.select(*RUN_KEYS, (F.col("k") + 1).alias("k"))
    gaps = successors.join(present, [*RUN_KEYS, "k"], "left_anti") \
        .groupBy(*RUN_KEYS).agg(F.min("k").alias("first_gap"))
    failed_at = grid.where(broken_page()).groupBy(*RUN_KEYS) \
        .agg(F.min("k").alias("first_failed_k"))
    window_rows = [(e, lo, hi) for e, (lo, hi) in (windows or {}).items()]
    win = parsed.sparkSession.createDataFrame(window_rows, "endpoint string, window_lo long, window_hi long")
    b = (summary.join(gaps, RUN_KEYS, "left").join(failed_at, RUN_KEYS, "left")
         .join(F.broadcast(win), "endpoint", "left"))
    first_gap = F.when(F.col("has_first") == 0, F.lit(0)).otherwise(F.col("first_gap"))
    limit_k = F.when(F.col("window_hi").isNotNull(),
                     F.floor((F.col("window_hi") - 1) / F.col("page_size")).cast("long"))
    reach = F.least(F.col("end_k"), limit_k)
    walked = F.least(reach, first_gap - 1)
    complete = reach.isNotNull() & (reach < first_gap)
    failed = F.col("first_failed_k").isNotNull() & (F.col("first_failed_k") <= walked)
    return b.select(*RUN_KEYS, "started_at", walked.alias("stop_k"),
                    complete.alias("complete"), failed.alias("failed"), "window_lo", "window_hi")


def run_records(parsed: DataFrame, bounds: DataFrame) -> DataFrame:
    """(endpoint, run_id, page_size, position, record, raw) for every record of the pages a run's walk keeps."""
    kept = parsed.where((F.col("offset") % F.col("page_size")) == 0) \
        .join(bounds.select(*RUN_KEYS, "stop_k", "window_lo", "window_hi"), RUN_KEYS, "inner") \
        .where((F.col("offset") / F.col("page_size")) <= F.col("stop_k"))
    rows = kept.select(*RUN_KEYS, "offset", "window_lo", "window_hi", "raw_records",
                       F.posexplode("records").alias("pos", "record"))
    position = (F.col("offset") + F.col("pos")).cast("long")
    in_window = F.col("window_lo").isNull() | (
        (position >= F.col("window_lo")) & (position < F.col("window_hi")))
    return rows.where(in_window).select(*RUN_KEYS, position.alias("position"), "record",
                                        F.get("raw_records", F.col("pos")).alias("raw"))


def latest_runs(bounds: DataFrame) -> DataFrame:
    """Per endpoint, the run whose offset-0 page was fetched last."""
    started = bounds.where(F.col("started_at").isNotNull())
    last = started.groupBy("endpoint").agg(F.max(F.struct("started_at", "run_id", "page_size")).alias("_l"))
    return last.select("endpoint", "_l.run_id", "_l.page_size")


# typing --------------------------------------------------------------------------------------
def kind(value: Column) -> Column:
    """The JSON kind of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID..."""
    return F.schema_of_variant(value)


def is_number(value: Column) -> Column:
    k = kind(value)
    return (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")


def is_text(value: Column) -> Column:
    return kind(value) == "STRING"


def text_of(value: Column) -> Column:
    """The text of a string value, the JSON text of a number, NULL for anything else."""
    return F.when(is_text(value), F.try_variant_get(value, "$", "string")) \
        .when(is_number(value), F.to_json(value))


def numeric_text(value: Column) -> Column:
    """The text of a value that is a number or text reading as a decimal number, else NULL."""
    text = text_of(value)
    reads = is_number(value) | (is_text(value) & text.rlike(DECIMAL_TEXT))
    return F.when(reads, F.trim(text))


def to_bigint(value: Column) -> Column:
    dec, approximate = (numeric_text(value).try_cast(t) for t in ("decimal(38,9)", "double"))
    # The decimal misses fractions beyond its ninth digit, the double those of very large numbers.
    whole = (dec == F.floor(dec)) & (approximate == F.rint(approximate)) & (dec >= F.lit(LONG_MIN)) & (dec <= F.lit(LONG_MAX))
    return F.when(whole, dec.cast("long"))


def convert(value: Column, dtype: T.DataType) -> Column:
    """A variant value converted to a declared type; NULL when it cannot be."""
    if isinstance(dtype, T.LongType):
        return to_bigint(value)
    if isinstance(dtype, T.DoubleType):
        return numeric_text(value).try_cast("double")
    if isinstance(dtype, T.StringType):
        return text_of(value)
    raise TypeError(dtype)


def typed_fields(record: Column, raw: Column, schema: T.StructType) -> list[Column]:
    """The declared fields of a record map, each converted to its type; absent fields are NULL.

    A number sent for a text field becomes its text in `raw`, the same record as sent.
    """
    def field(f: T.StructField) -> Column:
        value = F.try_element_at(record, F.lit(f.name))
        if isinstance(f.dataType, T.StringType):
            return F.when(is_number(value), F.try_element_at(raw, F.lit(f.name))).otherwise(text_of(value)).alias(f.name)
        return convert(value, f.dataType).alias(f.name)

    return [field(f) for f in schema.fields]


def table_rows(records: DataFrame, table: str) -> DataFrame:
    """Records typed to the raw table's declared schema, with their positions."""
    return records.select("position", *typed_fields(F.col("record"), F.col("raw"), RAW_SCHEMAS[table]))


# failures --------------------------------------------------------------------------------------
def page_errors(parsed: DataFrame) -> DataFrame:
    """Every failed page with the errors and warnings it carries, or the start of a non-JSON body."""
    failed = parsed.where(broken_page())
    errors = F.try_variant_get(F.col("doc"), "$.errors", "array<string>")
    warnings = F.try_variant_get(F.col("doc"), "$.warnings", "array<string>")
    return failed.select(
        "run_id", "endpoint", "offset", "status", "fetched_at",
        F.array_join(errors, "; ").alias("errors"), F.array_join(warnings, "; ").alias("warnings"),
        F.when(F.col("doc").isNull(), F.substring("body", 1, 500)).alias("body_prefix"))


def failure_message(errors: DataFrame) -> str:
    """A readable reason for a failed load from a few rows of `page_errors`."""
    parts = [f"{errors.count()} failed page(s), the first of them"]
    for r in errors.orderBy("offset").limit(5).collect():
        detail = r["errors"] or r["body_prefix"] or ""
        parts.append(f"{r['endpoint']} {r['run_id']} offset {r['offset']}: status {r['status']} {detail}")
    return "; ".join(parts)
