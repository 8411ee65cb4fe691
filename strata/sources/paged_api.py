"""Fetching a paged JSON API on the executors, landing one row per page.

`PagedApiSource` is a Spark Python data source: each input partition is a share of the page requests
(endpoint, run and offset), fetched on an executor one after another through a transport. `fetch_runs` reads
several runs side by side in rounds of page requests, which grow with what a run has given so far,
lands each round in a folder, and closes a run after the first round holding a short, empty or failed page
of it; the run walk in `api_pages` then discards pages beyond the end. Landing first means later steps
never fetch a page again.

Transports:
- `files`: pages stored as `<root>/<run id, URL-quoted>/<endpoint with '/' as '__'>/<offset>.json`
  (without the run folder when `by_run` is 'false'), with an optional `<offset>.status` file
  holding the HTTP status (200 when absent); a missing page answers 404. Useful for replaying
  captured runs and for tests.
- `http`: GET `<base_url>/<endpoint>?<params>&offset=..&limit=..`, with a timeout and bounded
  retries on connection errors and 5xx answers. The parameters are the run's own, by default
  those of its endpoint in `ENDPOINT_PARAMS`.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from strata.schemas import ENDPOINT_PARAMS, RAW_SCHEMAS
from strata.session import fresh_path
from strata.sources.api_pages import broken_page, parse_pages

SOURCE_NAME = "strata_api_pages"
PAGE_SCHEMA = RAW_SCHEMAS["api_pages"]
#: Fetching tasks per core: starting one takes longer than most pages do, so a task fetches many.
FETCHES_PER_CORE = 4


def page_file(root: str, endpoint: str, offset: int, run_id: str | None = None) -> str:
    """Where the file transport keeps a page: `<root>/[<run>/]<endpoint>/<offset>.json`."""
    parts = [root] + ([urllib.parse.quote(run_id, safe="")] if run_id else [])
    return os.path.join(*parts, endpoint.replace("/", "__"), f"{offset}.json")


def fetch_file(root: str, endpoint: str, offset: int, run_id: str | None = None) -> tuple[int, str]:
    path = page_file(root, endpoint, offset, run_id)
    if not os.path.exists(path):
        return 404, ""
    status_path = path[: -len(".json")] + ".status"
    status = 200
    if os.path.exists(status_path):
        with open(status_path, encoding="utf-8") as fh:
            status = int(fh.read().strip())
    with open(path, encoding="utf-8") as fh:
        return status, fh.read()


def fetch_http(base_url: str, endpoint: str, offset: int, page_size: int, params: dict,
               timeout: float = 60.0, retries: int = 3) -> tuple[int, str]:
    query = urllib.parse.urlencode({**params, "offset": offset, "limit": page_size})
    url = f"{base_url.rstrip('/')}/{endpoint}?{query}"
    status, body = 0, ""
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", errors="replace")
            if status < 500:
                return status, body
        except (urllib.error.URLError, TimeoutError) as err:
            status, body = 599, str(err)
        time.sleep(min(30.0, 2.0 ** attempt))
    return status, body


class PageRequests(InputPartition):
    def __init__(self, requests: list[dict]):
        self.requests = requests


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        requests = json.loads(self.options["requests"])
        total = sum(r.get("pages", 1) for r in requests)
        tasks = min(total, int(self.options.get("tasks", total)))
        shares: list[list[dict]] = [[] for _ in range(tasks)]
        seen = 0
        for r in requests:  # pages are dealt in turn, so a task gets every so many pages of a run
            pages, size = r.get("pages", 1), int(r["page_size"])
            for k in range(min(pages, tasks)):
                shares[(seen + k) % tasks].append({**r, "offset": int(r["offset"]) + k * size, "pages": len(range(k, pages, tasks)),
                                                   "step": tasks * size})
            seen += pages
        return [PageRequests(share) for share in shares]

    def read(self, partition: PageRequests):
        o = self.options
        for r in partition.requests:
            endpoint, run_id, page_size = r["endpoint"], r["run_id"], int(r["page_size"])
            for offset in (r["offset"] + k * r["step"] for k in range(r["pages"])):
                if o.get("transport", "files") == "files":
                    status, body = fetch_file(o["root"], endpoint, offset, run_id if o.get("by_run", "true") == "true" else None)
                else:
                    status, body = fetch_http(o["base_url"], endpoint, offset, page_size, r.get("params") or {})
                yield (run_id, endpoint, offset, page_size, status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


class PagedApiSource(DataSource):
    """Spark data source: one row per requested page (option `requests`, a JSON list of
    endpoint, run_id, page_size, offset and optionally params and the number of `pages` from there on).
    Option `tasks` is the greatest number of tasks to share them; by default each page has its own."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedApiReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(PagedApiSource)


def fetch_runs(spark: SparkSession, runs: list[dict], transport: dict, wave: int = 16,
               landing: str | None = None) -> DataFrame:
    """Fetch several runs side by side and return their landed pages.

    Each run is a dict with endpoint, page_size and optionally run_id, params (selectors and
    field blocks), start (default 0) and limit (a bounded window of records from start). Every
    round requests the next pages of each run still open, all in one read, and lands them
    in a folder of its own; a run closes after a round holding one of its short, empty or failed
    pages, or when its window is covered.

    A round asks for `wave` pages of a run, or for half as many waves as the run has given, so a long run
    takes few rounds. Pages after the wave with the run's end aren't returned.
    """
    register(spark)
    landing = landing or fresh_path(spark, "landed-pages")
    todo = []
    for r in runs:
        start = int(r.get("start", 0))
        limit = r.get("limit")
        todo.append({"endpoint": r["endpoint"], "run_id": r.get("run_id") or f"run:{uuid.uuid4().hex[:12]}",
                     "page_size": int(r["page_size"]), "start": start, "next": start,
                     "params": r.get("params", ENDPOINT_PARAMS.get(r["endpoint"], {})),
                     "end": None if limit is None else start + int(limit)})
    options = {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in transport.items()}
    rounds: list[str] = []
    ends: list[tuple] = []
    while todo:
        requests = []
        for r in todo:
            size, waves = r["page_size"], max(1, (r["next"] - r["start"]) // r["page_size"] // wave // 2)
            pages = waves * wave if r["end"] is None else min(waves * wave, len(range(r["next"], r["end"], size)))
            if pages:
                requests.append({"endpoint": r["endpoint"], "run_id": r["run_id"], "page_size": size,
                                 "offset": r["next"], "pages": pages, "params": r["params"]})
            r["next"] += pages * size
        if not requests:
            break
        reader = spark.read.format(SOURCE_NAME).option("requests", json.dumps(requests)).option("tasks", FETCHES_PER_CORE * spark.sparkContext.defaultParallelism)
        for k, v in options.items():
            reader = reader.option(k, v)
        rounds.append(f"{landing.rstrip('/')}/wave-{uuid.uuid4().hex[:12]}")
        reader.load().write.parquet(rounds[-1])
        landed = parse_pages(spark.read.schema(PAGE_SCHEMA).parquet(rounds[-1]), distinct=False)
        terminal = broken_page() | (F.col("n_records") < F.col("page_size"))
        ended = {(r["endpoint"], r["run_id"]): r["offset"] for r in landed.where(terminal)
                 .groupBy("endpoint", "run_id").agg(F.min("offset").alias("offset")).collect()}
        for r in todo:
            if (last := ended.get((r["endpoint"], r["run_id"]))) is not None:
                span = wave * r["page_size"]
                ends.append((r["endpoint"], r["run_id"], r["start"] + ((last - r["start"]) // span + 1) * span))
        todo = [r for r in todo if (r["endpoint"], r["run_id"]) not in ended
                and (r["end"] is None or r["next"] < r["end"])]
    if not rounds:
        return spark.createDataFrame([], PAGE_SCHEMA)
    kept = spark.createDataFrame(ends, "endpoint string, run_id string, _end long").groupBy("endpoint", "run_id").agg(F.max("_end").alias("_end"))
    return (spark.read.schema(PAGE_SCHEMA).parquet(*rounds).join(F.broadcast(kept), ["endpoint", "run_id"], "left")
            .where(F.col("_end").isNull() | (F.col("offset") < F.col("_end"))).select(*PAGE_SCHEMA.names))


def fetch_run(spark: SparkSession, endpoint: str, page_size: int, transport: dict,
              wave: int = 16, start: int = 0, limit: int | None = None,
              run_id: str | None = None, landing: str | None = None, params: dict | None = None) -> DataFrame:
    """Fetch one run of `endpoint` from offset `start` and return its landed pages."""
    run = {"endpoint": endpoint, "page_size": page_size, "start": start, "limit": limit, "run_id": run_id}
    if params is not None:
        run["params"] = params
    return fetch_runs(spark, [run], transport, wave, landing)
