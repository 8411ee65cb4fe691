"""Diversity as of past dates, under uncertain ages and as turnover, against direct calculations."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from strata.jobs import analysis as jobs
from strata.plans.revised_diversity import diversity_age_uncertainty
from tests.test_loads import _clean, _month_runs, _revisions


def _occurrences(folder):
    rows = pd.read_parquet(os.path.join(folder, "occurrences.parquet")).to_dict("records")
    return {r["oid"]: {k: _clean(v) for k, v in r.items()} for r in rows}


def _midpoint(r):
    ages = [a for a in (r["eag"], r["lag"]) if a is not None]
    return sum(ages) / len(ages) if ages else None


def _genus(r):
    return None if r["tna"] is None else r["tna"].split(" ")[0]


def test_diversity_as_of_equals_a_replay(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        records, known = _occurrences(folder), {}
        revisions = sorted(_revisions(folder), key=lambda r: r["fetched_at"])
        expected, at = {}, 0
        for date in _month_runs():
            while at < len(revisions) and revisions[at]["fetched_at"] < date:
                r = revisions[at]
                old = known.get(r["oid"])
                if old is None or (r["dmd"], r["fetched_at"]) > (old["dmd"], old["fetched_at"]):
                    known[r["oid"]] = r
                at += 1
            bins = defaultdict(lambda: (set(), set(), set()))
            for oid, r in {**records, **known}.items():
                if _midpoint(r) is not None:
                    for place, value in zip(bins[math.floor(_midpoint(r) / 10) * 10], (oid, _genus(r), r["cid"])):
                        place.add(value)
            for start, sets in bins.items():
                expected[date, start] = tuple(len(s - {None}) for s in sets)
        got = jobs.diversity_as_of(spark, folder).collect()
        assert {(r.as_of, r.bin_start): tuple(r)[2:] for r in got} == expected and len(got) == len(expected)


def test_turnover_equals_a_count(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        ages = defaultdict(list)
        for r in _occurrences(folder).values():
            if _genus(r) is not None and _midpoint(r) is not None:
                ages[_genus(r)].append(math.floor(_midpoint(r) / 10) * 10)
        spans = [(max(a), min(a)) for a in ages.values()]
        got = {r.bin_start: r for r in jobs.turnover_rates(spark, folder).collect()}
        assert sorted(got) == list(range(min(s[1] for s in spans), max(s[0] for s in spans) + 1, 10))
        for b, r in got.items():
            crossing, ending = sum(f > b > y for f, y in spans), sum(f > b == y for f, y in spans)
            starting, confined = sum(f == b > y for f, y in spans), sum(f == b == y for f, y in spans)
            assert (r.crossing, r.ending, r.starting, r.confined) == (crossing, ending, starting, confined)
            rates = [math.log((crossing + n) / crossing) / 10 if crossing else None for n in (starting, ending)]
            assert [r.origination_rate, r.extinction_rate] == pytest.approx(rates)


def _shares(r):
    ages = [a for a in (r["eag"], r["lag"]) if a is not None]
    if not ages:
        return {}
    lo, hi = min(ages), max(ages)
    first = math.floor(lo / 10) * 10
    if lo == hi:
        return {first: 1.0}
    shares = {b: (min(hi, b + 10) - max(lo, b)) / (hi - lo) for b in range(first, math.floor(hi / 10) * 10 + 1, 10)}
    return {b: s for b, s in shares.items() if s > 0}


def _check_uncertainty(rows, records):
    expected, missed = defaultdict(float), defaultdict(lambda: 1.0)
    for r in records:
        for b, share in _shares(r).items():
            expected[b] += share
            if _genus(r) is not None:
                missed[b, _genus(r)] *= 1 - share
    genera = defaultdict(float)
    for (b, _), chance in missed.items():
        genera[b] += 1 - chance
    assert {r.bin_start: r.expected_occurrences for r in rows} == pytest.approx(dict(expected), abs=1e-8)
    assert {r.bin_start: r.expected_genera for r in rows} == pytest.approx({b: genera[b] for b in expected}, abs=1e-8)
    assert sum(r.expected_occurrences for r in rows) == pytest.approx(sum(bool(_shares(r)) for r in records))


def test_uncertain_ages_equal_a_sum(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        _check_uncertainty(jobs.diversity_age_uncertainty(spark, folder).collect(), list(_occurrences(folder).values()))


def test_ranges_of_any_width(spark):
    # Made-up ranges: points, edges of bins, reversed, negative and very wide ones.
    ages = [(20.0, 20.0), (30.0, 20.0), (20.0, 40.0), (None, 5.0), (5.0, None), (None, None), (-3.0, 12.0), (60000.0, -40.0), (25.0, 24.0),
            (39.9, 20.1), (50.0, 10.0), (10.0, 50.0)]
    rows = [(f"occ:{k}", early, late, None if k == 4 else f"G{k % 2} x") for k, (early, late) in enumerate(ages)]
    table = spark.createDataFrame(rows + rows[:3], "oid string, eag double, lag double, tna string")
    records = [dict(zip(("oid", "eag", "lag", "tna"), r)) for r in rows]
    _check_uncertainty(diversity_age_uncertainty(table).collect(), records)
