"""The requests that fetch runs need, and how far landed pages answer them.

A run reads one endpoint with one page size, from offset 0 up to its first page with fewer records
than asked for. The ledger lists every request on that way. A run whose requests have all landed can
be loaded; the others name what has to be fetched again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import ENDPOINT_PARAMS
from strata.sources.api_pages import broken_page, parse_pages

RUN = ["endpoint", "run_id", "page_size"]
LANDED, FAILED, MISSING = "landed", "failed", "missing"


def request_text(endpoint: Column, page_size: Column, offset: Column) -> Column:
    """A request as it is sent: the endpoint and its parameters by name, not encoded."""
    text = None
    for name, params in ENDPOINT_PARAMS.items():
        values = {k: F.lit(v) for k, v in params.items()} | {"limit": page_size, "offset": offset}
        pairs = F.concat_ws("&", *[F.concat(F.lit(f"{k}="), values[k].cast("string")) for k in sorted(values)])
        text = F.when(endpoint == name, pairs) if text is None else text.when(endpoint == name, pairs)
    plain = F.concat(F.lit("limit="), page_size.cast("string"), F.lit("&offset="), offset.cast("string"))
    return F.concat(endpoint, F.lit("?"), text.otherwise(plain))


def landed_pages(pages: DataFrame) -> DataFrame:
    """One row per run and offset with pages: state, records (the most that a page there has) and body_hash of that page.

    A page that failed once counts as failed, even if it landed well at another time.
    """
    rows = pages.where(F.col("page_size") > 0)
    parsed = parse_pages(rows, distinct=False)
    return (parsed.groupBy(*RUN, "offset")
            .agg(F.max(broken_page()).alias("_broken"), F.max(F.struct("n_records", F.md5("body").alias("hash"))).alias("_most"))
            .select(*RUN, "offset", F.when(F.col("_broken"), FAILED).otherwise(LANDED).alias("state"),
                    F.when(~F.col("_broken"), F.col("_most.n_records")).alias("records"),
                    F.col("_most.hash").alias("body_hash")))


def request_ledger(landed: DataFrame) -> DataFrame:
    """Every request of every run in `landed_pages` output: run, offset, state, records, body_hash.

    A run without an end is listed up to the request after its last landed page.
    """
    on_way = F.col("offset") % F.col("page_size") == 0
    good = on_way & (F.col("state") == LANDED)
    last = F.coalesce(F.min(F.when(good & (F.col("records") < F.col("page_size")), F.col("offset"))),
                      F.max(F.when(good, F.col("offset") + F.col("page_size"))), F.lit(0))
    requests = landed.groupBy(*RUN).agg(last.alias("_last")).select(
        *RUN, F.explode(F.sequence(F.lit(0).cast("long"), "_last", "page_size")).alias("offset"))
    return requests.join(landed, [*RUN, "offset"], "left").select(
        *RUN, "offset", F.coalesce("state", F.lit(MISSING)).alias("state"), "records", "body_hash")


def whole_runs(ledger: DataFrame) -> DataFrame:
    """Per run: complete (every request has landed) and records."""
    return ledger.groupBy(*RUN).agg(F.min(F.col("state") == LANDED).alias("complete"),
                                    F.coalesce(F.sum("records"), F.lit(0)).alias("records"))


def records_of(pages: DataFrame, ledger: DataFrame) -> DataFrame:
    """The records of the landed requests in `ledger`: run, position, record and its fields as sent (`raw`)."""
    wanted = ledger.where(F.col("records") > 0).select(*RUN, "offset", "body_hash")
    found = (pages.withColumn("body_hash", F.md5("body")).join(wanted, [*RUN, "offset", "body_hash"], "left_semi")
             .dropDuplicates([*RUN, "offset"]))
    return parse_pages(found, distinct=False).select(
        *RUN, "offset", "raw_records", F.posexplode("records").alias("pos", "record")).select(
        *RUN, (F.col("offset") + F.col("pos")).alias("position"), "record", F.get("raw_records", F.col("pos")).alias("raw"))
