"""Ingest jobs: landed API pages to raw tables, failure reports and record typing.

Raw tables written here live in the warehouse under their raw names; a table whose run brought
no records is left as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from strata.schemas import ENDPOINT_TABLES, RAW_SCHEMAS, WINDOWED_ENDPOINTS
from strata.session import fresh_path, work_dir
from strata.sinks.warehouse import Warehouse, load_raw
from strata.sources import api_pages as P
from strata.sources import fetch_runs as R
from strata.sources.tables import read_raw


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_pages(read_raw(spark, folder, "api_pages"))


def pick_run(bounds: DataFrame, endpoint: str, run_id: str | None) -> Row | None:
    """The latest run of the endpoint, by default among those that are complete and have no failed page."""
    runs = bounds.where(F.col("endpoint") == endpoint)
    runs = runs.where("complete AND NOT failed") if run_id is None else runs.where(F.col("run_id") == run_id)
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").desc(), F.col("page_size").desc()).first()


def load_run(spark: SparkSession, parsed: DataFrame, endpoint: str, run_id: str | None,
             window: tuple[int, int] | None, warehouse: Warehouse, disposition: str = "replace") -> DataFrame:
    """Typed records of one run, loaded into the raw table: by default the table is replaced when
    the run brought records (see `load_raw` for the other dispositions).

    Raises `FailedLoad` (writing nothing) when a page the run needs has failed or is missing.
    """
    table = P.TABLE_OF_ENDPOINT[endpoint]
    scoped = parsed.where(F.col("endpoint") == endpoint)
    windows = {endpoint: window} if window else None
    bounds = P.run_bounds(scoped.select("endpoint", "run_id", "offset", "page_size", "status",
                                        "fetched_at", "n_records"), windows)
    chosen = pick_run(bounds, endpoint, run_id)
    empty = spark.createDataFrame([], "position long").select(
        "position", *[F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table].fields])
    if chosen is None:
        return empty
    is_chosen = (F.col("run_id") == chosen["run_id"]) & (F.col("page_size") == chosen["page_size"])
    own = scoped.where(is_chosen)
    if chosen["failed"]:
        raise P.FailedLoad(P.failure_message(P.page_errors(own)))
    if not chosen["complete"]:
        after = -1 if chosen["stop_k"] is None else chosen["stop_k"]
        raise P.FailedLoad(f"{endpoint} {chosen['run_id']}: the page at offset {(after + 1) * chosen['page_size']} is missing")
    rows = P.table_rows(P.run_records(own, bounds.where(is_chosen)), table)
    staged = fresh_path(spark, "run-rows")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    load_raw(warehouse, rows.drop("position"), table, disposition)
    return rows


def ingest_occurrence_pages(spark: SparkSession, folder: str, run_id: str | None = None,
                            disposition: str = "replace") -> DataFrame:
    """Raw occurrences from one landed occurrence run; fails on an error page."""
    return load_run(spark, _parsed(spark, folder), "occs/list.json", run_id, None, Warehouse(spark), disposition)


def ingest_collection_window(spark: SparkSession, folder: str, run_id: str | None = None,
                             window_offset: int = 0, window_limit: int = 1000) -> DataFrame:
    """Raw sites from the first thousand records of one landed sites run."""
    return load_run(spark, _parsed(spark, folder), "colls/list.json", run_id,
                    (window_offset, window_offset + window_limit), Warehouse(spark))


def refresh_raw_tables(spark: SparkSession, pages: DataFrame, warehouse: Warehouse,
                       limits: Mapping[str, int] = WINDOWED_ENDPOINTS):
    """Load the latest run of every endpoint in order; stop at the first failed one.

    `limits` bounds the records read of some endpoints; pass an empty mapping for a full load.
    Bodies are parsed twice at most: once for a page index (sizes and statuses, staged in the
    shared folder) from which every run's end and failures are found, and once more only for
    the pages of the runs being loaded, whose records are staged per endpoint in one job.
    Returns the outcome rows and the raw tables that were replaced.
    """
    staged_index = fresh_path(spark, "page-index")
    P.page_index(pages).write.parquet(staged_index)
    index = spark.read.parquet(staged_index)
    windows = {e: (0, n) for e, n in limits.items()}
    bounds = P.run_bounds(index, windows)
    latest = {r["endpoint"]: r for r in bounds.join(P.latest_runs(bounds), P.RUN_KEYS, "left_semi").collect()}
    plan, stopped = [], False
    for endpoint, table in ENDPOINT_TABLES:
        run = latest.get(endpoint)
        if stopped:
            plan.append((endpoint, table, run["run_id"] if run else None, "skipped"))
        elif run is None:
            plan.append((endpoint, table, None, "empty"))
        elif run["failed"] or not run["complete"]:
            plan.append((endpoint, table, run["run_id"], "failed"))
            stopped = True
        else:
            plan.append((endpoint, table, run["run_id"], "load"))
    chosen = [(e, latest[e]["run_id"], latest[e]["page_size"]) for e, _, _, what in plan if what == "load"]
    loaded: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    if chosen:
        keys = spark.createDataFrame(chosen, "endpoint string, run_id string, page_size long")
        run_pages = pages.join(F.broadcast(keys), P.RUN_KEYS, "left_semi")
        run_bounds = bounds.join(F.broadcast(keys), P.RUN_KEYS, "left_semi")
        staged_records = fresh_path(spark, "run-records")
        P.run_records(P.parse_pages(run_pages), run_bounds).write.partitionBy("endpoint") \
            .parquet(staged_records)
        records = spark.read.parquet(staged_records)
        for endpoint, table, _, what in plan:
            if what != "load":
                continue
            rows = P.table_rows(records.where(F.col("endpoint") == endpoint), table).drop("position")
            if rows.isEmpty():
                continue
            loaded[table] = warehouse.replace_table(rows, table)
            counts[table] = loaded[table].count()
    outcomes = []
    for endpoint, table, run_id, what in plan:
        if what == "load":
            what = "loaded" if table in loaded else "empty"
        outcomes.append((endpoint, table, run_id, what, counts.get(table, 0)))
    report = spark.createDataFrame(
        outcomes, "endpoint string, raw_table string, run_id string, outcome string, rows_loaded long")
    return report, loaded


def ingest_all_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all eight raw tables from each endpoint's latest landed run."""
    report, _ = refresh_raw_tables(spark, read_raw(spark, folder, "api_pages"), Warehouse(spark))
    return report


def page_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed page with its status and the error text it carries."""
    return P.page_errors(_parsed(spark, folder))


def record_fields(parsed: DataFrame) -> DataFrame:
    """(endpoint, field, value) for every field of every record on successful pages."""
    ok = parsed.where(F.col("status") == 200)
    recs = ok.select("endpoint", F.explode("records").alias("record"))
    return recs.select("endpoint", F.explode("record").alias("field", "value"))


def infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The type a schema-detecting load would give each field of each endpoint."""
    cells = record_fields(_parsed(spark, folder))
    k = P.kind(F.col("value"))
    present = cells.where(F.col("value").isNotNull() & (k != "VOID"))
    agg = present.groupBy("endpoint", "field").agg(
        F.count(F.lit(1)).alias("present_records"),
        F.count(F.when(k != "BOOLEAN", F.lit(1))).alias("_not_bool"),
        F.count(F.when(k != "BIGINT", F.lit(1))).alias("_not_int"),
        F.count(F.when(~P.is_number(F.col("value")), F.lit(1))).alias("_not_num"),
        F.count(F.when(P.is_text(F.col("value")) & P.text_of(F.col("value")).rlike(P.DECIMAL_TEXT),
                       F.lit(1))).alias("text_numbers"))
    inferred = F.when(F.col("_not_bool") == 0, "boolean").when(F.col("_not_int") == 0, "bigint") \
        .when(F.col("_not_num") == 0, "double").otherwise("string")
    return agg.select("endpoint", "field", inferred.alias("inferred_type"),
                      F.col("present_records").cast("long"), F.col("text_numbers").cast("long"))


def conform_record_types(spark: SparkSession, folder: str) -> DataFrame:
    """Per declared occurrence field: values present, converted to the declared type, and failed."""
    parsed = _parsed(spark, folder).where((F.col("endpoint") == "occs/list.json") & (F.col("status") == 200))
    recs = parsed.select(F.explode("records").alias("record"))
    fields = RAW_SCHEMAS["occurrences"].fields
    aggs = []
    for i, f in enumerate(fields):
        v = F.try_element_at(F.col("record"), F.lit(f.name))
        here = v.isNotNull() & (P.kind(v) != "VOID")
        aggs += [F.count(F.when(here, F.lit(1))).alias(f"p{i}"),
                 F.count(P.convert(v, f.dataType)).alias(f"c{i}")]
    counts = recs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("field"),
                              F.lit(f.dataType.simpleString()).alias("declared_type"),
                              F.col(f"p{i}").cast("long").alias("present"),
                              F.col(f"c{i}").cast("long").alias("converted"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows)).withColumn("failed", F.col("present") - F.col("converted"))


# every run ever landed ----------------------------------------------------------------------
def fetch_request_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every request that each fetch run needs, whether it landed, and its text for fetching it again."""
    ledger = R.request_ledger(R.landed_pages(read_raw(spark, folder, "api_pages")))
    return ledger.drop("body_hash").withColumn("request", R.request_text(*(F.col(c) for c in ("endpoint", "page_size", "offset"))))


def load_log(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """What loading all runs in the order of their first page does: outcome, rows written and table size after each."""
    runs = pages.groupBy(*R.RUN).agg(F.min("fetched_at").alias("started")).join(R.whole_runs(ledger), R.RUN, "left")
    written = F.when(F.col("complete"), F.col("records")).otherwise(0).cast("long")
    order = Window.partitionBy("endpoint").orderBy("started", "run_id", "page_size")
    sums = runs.withColumn("rows_written", written).withColumn("table_rows", F.sum("rows_written").over(order))
    outcome = (F.when(~F.coalesce("complete", F.lit(False)), "refused").when(F.col("rows_written") == 0, "empty")
               .when(F.col("table_rows") == F.col("rows_written"), "created").otherwise("appended"))
    return sums.select(*R.RUN, outcome.alias("outcome"), "rows_written", "table_rows")


def backfill_raw_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load every fetch run ever landed into the raw tables of `database`, by default a new one.

    An endpoint's first run only goes into a table without rows; if one has any, nothing is written
    and `FailedLoad` is raised. Later runs are appended. Runs with a failed or missing page are left
    out. Returns the log of runs, which is also kept in the table `load_log`.
    """
    database = database or f"raw_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    warehouse = Warehouse(spark, f"{work_dir(spark)}/{database}", database)
    taken = [t for _, t in ENDPOINT_TABLES if warehouse.exists(t) and not warehouse.read(t).isEmpty()]
    if taken:
        raise P.FailedLoad(f"these tables hold rows already: {', '.join(taken)}")
    pages, staged = read_raw(spark, folder, "api_pages"), fresh_path(spark, "backfill")
    R.request_ledger(R.landed_pages(pages)).write.parquet(f"{staged}/ledger")
    ledger = spark.read.parquet(f"{staged}/ledger")
    log = warehouse.replace_table(load_log(pages.select(*R.RUN, "fetched_at"), ledger), "load_log")
    loaded = log.where(F.col("rows_written") > 0).select(*R.RUN, "outcome")
    R.records_of(pages, ledger.join(loaded, R.RUN, "left_semi")).join(loaded, R.RUN) \
        .write.partitionBy("endpoint", "outcome").parquet(f"{staged}/records")

    def load(endpoint: str, table: str) -> None:
        records = spark.read.parquet(f"{staged}/records").where(F.col("endpoint") == endpoint)
        for outcome, disposition in (("created", "if_empty"), ("appended", "append")):
            load_raw(warehouse, P.table_rows(records.where(F.col("outcome") == outcome), table).drop("position"), table, disposition)

    endpoints = {r["endpoint"] for r in loaded.select("endpoint").distinct().collect()}
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda pair: load(*pair), [pair for pair in ENDPOINT_TABLES if pair[0] in endpoints]))
    return log
