"""Provinces are judged by their modularity, calculated here from the links."""

from __future__ import annotations

from collections import Counter

import pytest

from strata.jobs import analysis as jobs
from strata.plans.provinces import faunal_provinces
from tests.test_revised_diversity import _genus, _occurrences


def modularity(links, rows):
    of = {(r.kind, r.name): r.province for r in rows}
    assert len(of) == len(rows) and set(of) == {("site", s) for s, _ in links} | {("genus", g) for _, g in links}
    sites, genera = Counter(of["site", s] for s, _ in links), Counter(of["genus", g] for _, g in links)
    within = sum(of["site", s] == of["genus", g] for s, g in links)
    return within / len(links) - sum(n * genera[p] for p, n in sites.items()) / len(links) ** 2


@pytest.mark.parametrize("name", ["small", "odd"])
def test_provinces_of_the_sample_tables(spark, sf_small, odd_dir, name):
    folder = {"small": sf_small, "odd": odd_dir}[name]
    links = {(r["cid"], _genus(r)) for r in _occurrences(folder).values() if r["cid"] is not None and r["tna"] is not None}
    assert modularity(links, jobs.faunal_provinces(spark, folder).collect()) > 0.2


def test_separate_faunas_and_no_rows(spark):
    # Made-up faunas that share nothing, and sites that repeat.
    rows = [(f"s{k}", f"G{k % 3}{j} x") for k in range(30) for j in range(4)]
    table = spark.createDataFrame(rows + rows[:9] + [(None, "G"), ("s1", None)], "cid string, tna string")
    assert modularity({(s, g.split(" ")[0]) for s, g in rows}, faunal_provinces(spark, table).collect()) > 0.4
    assert faunal_provinces(spark, table.limit(0)).count() == 0
