"""Landed pages to raw tables, checked against a direct page-by-page walk in plain Python."""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.jobs import ingest as jobs
from strata.schemas import ENDPOINT_TABLES, RAW_SCHEMAS, WINDOWED_ENDPOINTS
from strata.sources.api_pages import FailedLoad
from tests.oracle import rows_of

DECIMAL = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")


def _pages(folder):
    df = pd.read_parquet(os.path.join(folder, "api_pages.parquet")).drop_duplicates()
    out = []
    for r in df.to_dict("records"):
        try:
            doc = json.loads(r["body"])
        except ValueError:
            doc = None
        recs = doc.get("records") if isinstance(doc, dict) else None
        r["doc"], r["records"] = doc, recs if isinstance(recs, list) else None
        out.append(r)
    return out


def _walk(pages, endpoint, run_id, window=None):
    """Follow a run's offsets one page at a time: (records with positions, failed, started)."""
    mine = {p["offset"]: p for p in pages if p["endpoint"] == endpoint and p["run_id"] == run_id}
    if 0 not in mine:
        return [], True
    size = mine[0]["page_size"]
    out, k = [], 0
    while not window or k * size < window[1]:
        p = mine.get(k * size)
        if p is None or p["status"] != 200:
            return [], True
        recs = p["records"] or []
        out += [(k * size + i, rec) for i, rec in enumerate(recs)]
        if len(recs) < size:
            break
        k += 1
    if window:
        out = [(pos, rec) for pos, rec in out if window[0] <= pos < window[1]]
    return out, False


def _number_text(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str) and DECIMAL.match(v):
        return v.strip()
    return None


def _convert(v, dtype):
    if v is None:
        return None
    name = dtype.simpleString()
    if name == "string":
        return v if isinstance(v, str) else json.dumps(v)
    text = _number_text(v)
    if text is None:
        return None
    if name == "double":
        return float(text)
    try:
        d = Decimal(text)
    except InvalidOperation:
        return None
    if d == d.to_integral_value() and -(2 ** 63) <= d <= 2 ** 63 - 1:
        return int(d)
    return None


def _typed(records, table):
    fields = RAW_SCHEMAS[table].fields
    return pd.DataFrame([[pos] + [_convert(rec.get(f.name), f.dataType) for f in fields]
                         for pos, rec in records], columns=["position"] + [f.name for f in fields])


def _latest(pages, endpoint):
    starts = [(p["fetched_at"], p["run_id"]) for p in pages if p["endpoint"] == endpoint and p["offset"] == 0]
    return max(starts)[1] if starts else None


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_occurrence_runs_match_walk(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    pages = _pages(folder)
    runs = sorted({p["run_id"] for p in pages if p["endpoint"] == "occs/list.json"})
    assert runs
    for run in runs:
        expected, failed = _walk(pages, "occs/list.json", run)
        if failed:
            with pytest.raises(FailedLoad):
                jobs.ingest_occurrence_pages(spark, folder, run_id=run)
            continue
        got = jobs.ingest_occurrence_pages(spark, folder, run_id=run).toPandas()
        assert rows_of(got) == rows_of(_typed(expected, "occurrences")), run


def test_collection_window_matches_walk(spark, odd_dir):
    pages = _pages(odd_dir)
    for run in sorted({p["run_id"] for p in pages if p["endpoint"] == "colls/list.json"}):
        expected, failed = _walk(pages, "colls/list.json", run, (0, 1000))
        if failed:
            with pytest.raises(FailedLoad):
                jobs.ingest_collection_window(spark, odd_dir, run_id=run)
            continue
        got = jobs.ingest_collection_window(spark, odd_dir, run_id=run).toPandas()
        assert rows_of(got) == rows_of(_typed(expected, "collections")), run


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_ingest_all_outcomes(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    pages = _pages(folder)
    expected, stopped = [], False
    for endpoint, table in ENDPOINT_TABLES:
        run = _latest(pages, endpoint)
        if stopped:
            expected.append((endpoint, table, run, "skipped", 0))
            continue
        if run is None:
            expected.append((endpoint, table, None, "empty", 0))
            continue
        window = (0, WINDOWED_ENDPOINTS[endpoint]) if endpoint in WINDOWED_ENDPOINTS else None
        recs, failed = _walk(pages, endpoint, run, window)
        if failed:
            expected.append((endpoint, table, run, "failed", 0))
            stopped = True
        elif not recs:
            expected.append((endpoint, table, run, "empty", 0))
        else:
            expected.append((endpoint, table, run, "loaded", len(recs)))
    got = [tuple(r) for r in jobs.ingest_all_endpoints(spark, folder).collect()]
    assert got == expected


def test_page_error_report(spark, odd_dir):
    pages = _pages(odd_dir)
    expected = []
    for p in pages:
        if p["status"] == 200:
            continue
        doc = p["doc"]
        errs = "; ".join(doc["errors"]) if isinstance(doc, dict) and isinstance(doc.get("errors"), list) else None
        warns = "; ".join(doc["warnings"]) if isinstance(doc, dict) and isinstance(doc.get("warnings"), list) else None
        prefix = p["body"][:500] if doc is None else None
        expected.append((p["run_id"], p["endpoint"], p["offset"], p["status"], p["fetched_at"], errs, warns, prefix))
    got = jobs.page_error_report(spark, odd_dir).toPandas()
    assert rows_of(got) == rows_of(pd.DataFrame(expected, columns=got.columns))


def test_infer_record_schema(spark, odd_dir):
    seen: dict = {}
    for p in _pages(odd_dir):
        if p["status"] != 200:
            continue
        for rec in p["records"] or []:
            for field, v in rec.items():
                if v is not None:
                    seen.setdefault((p["endpoint"], field), []).append(v)
    expected = []
    for (endpoint, field), vals in seen.items():
        if all(isinstance(v, bool) for v in vals):
            t = "boolean"
        elif all(isinstance(v, int) and not isinstance(v, bool) and -(2 ** 63) <= v < 2 ** 63 for v in vals):
            t = "bigint"
        elif all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in vals):
            t = "double"
        else:
            t = "string"
        texts = sum(1 for v in vals if isinstance(v, str) and DECIMAL.match(v))
        expected.append((endpoint, field, t, len(vals), texts))
    got = jobs.infer_record_schema(spark, odd_dir).toPandas()
    assert rows_of(got) == rows_of(pd.DataFrame(expected, columns=got.columns))


def test_conform_record_types(spark, odd_dir):
    fields = RAW_SCHEMAS["occurrences"].fields
    counts = {f.name: [0, 0] for f in fields}
    for p in _pages(odd_dir):
        if p["status"] != 200 or p["endpoint"] != "occs/list.json":
            continue
        for rec in p["records"] or []:
            for f in fields:
                v = rec.get(f.name)
                if v is not None:
                    counts[f.name][0] += 1
                    counts[f.name][1] += _convert(v, f.dataType) is not None
    got = {r.field: (r.present, r.converted, r.failed) for r in jobs.conform_record_types(spark, odd_dir).collect()}
    assert got == {k: (a, b, a - b) for k, (a, b) in counts.items()}


def _pages_df(spark, bodies, statuses=None, size=2):
    import datetime as dt

    rows = []
    for i, body in enumerate(bodies):
        status = statuses[i] if statuses else 200
        rows.append(("run:t", "occs/list.json", i * size, size, status, body, dt.datetime(2024, 1, 1, 0, 0, i)))
    return spark.createDataFrame(rows, "run_id string, endpoint string, offset long, page_size long, "
                                       "status int, body string, fetched_at timestamp_ntz")


def _page(n, start=0):
    # Made-up records: ids only.
    return json.dumps({"records": [{"oid": f"occ:{start + i}"} for i in range(n)]})


@pytest.mark.parametrize("bodies,expected", [
    ([_page(2), _page(2, 2), _page(1, 4)], 5),
    ([_page(2), _page(2, 2), _page(0)], 4),
    ([_page(2), _page(1, 2), _page(2, 3)], 3),
    ([json.dumps({"records": []})], 0),
    (["{}"], 0),
])
def test_run_ends_at_first_short_page(spark, tmp_dir, bodies, expected):
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    before = wh.location("occurrences") if wh.exists("occurrences") else None
    rows = jobs.load_run(spark, P.parse_pages(_pages_df(spark, bodies)), "occs/list.json", "run:t", None, wh)
    assert rows.count() == expected
    after = wh.location("occurrences") if wh.exists("occurrences") else None
    assert (after != before) == (expected > 0)


def test_failed_pages_stop_the_load(spark, tmp_dir):
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    before = wh.location("occurrences") if wh.exists("occurrences") else None
    bad_json = _pages_df(spark, [_page(2), json.dumps({"errors": ["bad selector"]})], [200, 400])
    with pytest.raises(FailedLoad, match="bad selector"):
        jobs.load_run(spark, P.parse_pages(bad_json), "occs/list.json", "run:t", None, wh)
    html = "<html>" + "x" * 600
    bad_html = _pages_df(spark, [html], [502])
    with pytest.raises(FailedLoad) as err:
        jobs.load_run(spark, P.parse_pages(bad_html), "occs/list.json", "run:t", None, wh)
    assert html[:500] in str(err.value) and html[:501] not in str(err.value)
    assert (wh.location("occurrences") if wh.exists("occurrences") else None) == before


def test_loose_number_types(spark, tmp_dir):
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    body = json.dumps({"records": [{"oid": "a", "lng": "1.5"}, {"oid": "b", "lng": 2.5}, {"oid": "c"},
                                   {"oid": "d", "lng": "east"}, {"oid": "e", "rnk": "3.0", "gpl": 1e3}]})
    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    rows = jobs.load_run(spark, P.parse_pages(_pages_df(spark, [body], size=10)), "occs/list.json",
                         "run:t", None, wh)
    got = {r.oid: (r.lng, r.rnk, r.gpl) for r in rows.collect()}
    assert got == {"a": (1.5, None, None), "b": (2.5, None, None), "c": (None, None, None),
                   "d": (None, None, None), "e": (None, 3, 1000)}


def test_a_cut_off_page_fails_the_load(spark, tmp_dir):
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    before = wh.location("occurrences") if wh.exists("occurrences") else None
    # Made-up pages, the second one deliberately cut off.
    pages = _pages_df(spark, [_page(2), _page(2, 2)[:-9], _page(1, 4)])
    with pytest.raises(FailedLoad, match="1 failed page"):
        jobs.load_run(spark, P.parse_pages(pages), "occs/list.json", "run:t", None, wh)
    assert (wh.location("occurrences") if wh.exists("occurrences") else None) == before


def test_values_that_fit_no_declared_type_become_null(spark):
    from strata.sources import api_pages as P

    # Made-up values: only text and numbers are text, only whole numbers are whole.
    texts = {'"a"': "a", "7": "7", "true": None, "[1,2]": None, '{"a":1}': None, "null": None}
    wholes = {"12": 12, '"12.0"': 12, "12.00000000001": None, "12.5": None, "true": None, "1e3": 1000,
              "9223372036854775807": 9223372036854775807}
    for cases, convert in ((texts, P.text_of), (wholes, P.to_bigint)):
        rows = spark.createDataFrame([(k,) for k in cases], "body string")
        got = {r[0]: r[1] for r in rows.select("body", convert(F.parse_json("body"))).collect()}
        assert got == cases


def test_a_run_that_fails_after_it_was_emitted_is_held_back(spark, tmp_dir):
    from strata.streaming import pages as S

    def run():
        S.stream_page_ingest(spark, f"{tmp_dir}/landing/*", *(f"{tmp_dir}/{x}" for x in ("out", "held", "store", "seen")))
        return S.emitted(spark, f"{tmp_dir}/out", f"{tmp_dir}/held").count()

    _pages_df(spark, [_page(2), _page(1, 2)]).write.parquet(f"{tmp_dir}/landing/a")
    assert run() == 3
    failed = _pages_df(spark, [_page(2), "<html>"], [200, 502]).where("status = 502")
    failed.write.parquet(f"{tmp_dir}/landing/b")
    assert run() == 0
    assert spark.read.parquet(f"{tmp_dir}/held").count() == 3


def test_a_gap_fails_the_load(spark, tmp_dir):
    from strata.schemas import RAW_SCHEMAS
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    wh = Warehouse(spark, root=os.path.join(tmp_dir, "wh"))
    pages = _pages_df(spark, [_page(2), _page(2, 2), _page(1, 4)]).where("offset <> 2")
    with pytest.raises(FailedLoad, match="offset 2 is missing"):
        jobs.load_run(spark, P.parse_pages(pages), "occs/list.json", "run:t", None, wh)
    with pytest.raises(FailedLoad, match="offset 4 is missing"):
        jobs.load_run(spark, P.parse_pages(_pages_df(spark, [_page(2), _page(2, 2)])), "occs/list.json", "run:t", None, wh)
    assert jobs.load_run(spark, P.parse_pages(pages), "occs/list.json", "run:t", (0, 2), wh).count() == 2
    columns = [f.name for f in RAW_SCHEMAS["api_pages"].fields]
    report, loaded = jobs.refresh_raw_tables(spark, pages.select(*columns), wh, limits={})
    assert [(r.outcome, r.rows_loaded) for r in report.collect()][:2] == [("failed", 0), ("skipped", 0)] and not loaded


def test_numbers_sent_for_text_keep_their_digits(spark, tmp_dir):
    from strata.sinks.warehouse import Warehouse
    from strata.sources import api_pages as P

    body = '{"records": [{"oid": 1.50, "nam": 1.0, "gpl": 1e3, "cc2": "x", "env": true, "eag": 1.50}, {"oid": 100000000000000000000.10}]}'
    pages = _pages_df(spark, [body], size=5).withColumn("endpoint", F.lit("colls/list.json"))
    rows = jobs.load_run(spark, P.parse_pages(pages), "colls/list.json", "run:t", None, Warehouse(spark, root=f"{tmp_dir}/wh"))
    got = rows.orderBy("position").select("oid", "nam", "gpl", "cc2", "env", "eag").collect()
    assert [tuple(r) for r in got] == [("1.50", "1.0", "1e3", "x", None, 1.5), ("100000000000000000000.10", None, None, None, None, None)]


def _walks(folder):
    """Each run's requests by a plain walk over the landed pages: (run, offset) to (state, records)."""
    pages = pd.read_parquet(os.path.join(folder, "api_pages.parquet"))
    runs, started = {}, {}
    for r in pages.itertuples():
        key = (r.endpoint, r.run_id, r.page_size)
        started[key] = min(started.get(key, r.fetched_at), r.fetched_at)
        try:
            body = json.loads(r.body)
            count = len(body.get("records") or []) if isinstance(body, dict) else 0
        except ValueError:
            count = None
        runs.setdefault(key, {}).setdefault(r.offset, []).append(None if r.status != 200 else count)
    ledger = {}
    for (endpoint, run, size), at in runs.items():
        landed = [o for o in at if None not in at[o] and o % size == 0]
        short = [o for o in landed if max(at[o]) < size]
        for offset in range(0, (min(short) if short else max(landed, default=-size) + size) + 1, size):
            found = at.get(offset)
            ledger[endpoint, run, size, offset] = ("missing", None) if found is None else ("failed", None) if None in found \
                else ("landed", max(found))
    return ledger, started


def test_ledger_and_backfill_equal_a_walk(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        ledger, started = _walks(folder)
        got = jobs.fetch_request_ledger(spark, folder).collect()
        assert {tuple(r)[:4]: (r.state, r.records) for r in got} == ledger and len(got) == len(ledger)
        expected, tables = {}, {}
        for key in sorted(started, key=lambda k: (k[0], started[k], *k[1:])):
            parts = [v for k, v in ledger.items() if k[:3] == key]
            whole, before = all(state == "landed" for state, _ in parts), tables.get(key[0], 0)
            rows = sum(n for _, n in parts) if whole else 0
            tables[key[0]] = before + rows
            outcome = "refused" if not whole else "empty" if not rows else "appended" if before else "created"
            expected[key] = (outcome, rows, before + rows)
        database = f"walk_{os.path.basename(folder).replace('.', '_')}"
        log = jobs.backfill_raw_tables(spark, folder, database).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in log} == expected
        for endpoint, table in jobs.ENDPOINT_TABLES:
            if tables.get(endpoint):
                assert spark.table(f"{database}.{table}").count() == tables[endpoint]
        with pytest.raises(FailedLoad, match="hold rows already"):
            jobs.backfill_raw_tables(spark, folder, database)


def test_request_text(spark):
    from strata.sources.fetch_runs import request_text

    rows = spark.createDataFrame([("taxa/opinions.json", 500, 0), ("colls/list.json", 5, 10), ("new.json", 1, 2)], "e string, s long, o long")
    assert [r[0] for r in rows.select(request_text(F.col("e"), F.col("s"), F.col("o"))).collect()] == [
        "taxa/opinions.json?all_taxa=True&limit=500&offset=0&op_type=class",
        "colls/list.json?all_records=True&limit=5&offset=10&show=coords,paleoloc,loc,strat,geo", "new.json?limit=1&offset=2"]
