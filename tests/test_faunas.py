"""Similar faunas, geographic spread, clades and misspelt names against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from strata.jobs import analysis, lineage
from strata.plans.taxonomy import find_misspelt_names
from tests.test_revised_diversity import _genus, _midpoint, _occurrences
from tests.test_taxonomy import _rows


def _similar(records):
    sites = defaultdict(set)
    for r in records:
        if r["cid"] is not None and _genus(r) is not None and _midpoint(r) is not None:
            sites[math.floor(_midpoint(r) / 10) * 10, r["cid"]].add(_genus(r))
    by_bin = defaultdict(list)
    for (b, cid), genera in sites.items():
        by_bin[b].append((cid, genera))
    return {(b, *sorted((x, y)), len(g & h), len(g & h) / len(g | h)) for b, own in by_bin.items()
            for (x, g), (y, h) in combinations(own, 2) if len(g & h) >= 2 and 2 * len(g & h) >= len(g | h)}


def test_similar_sites_equal_all_pairs(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        got = [tuple(r) for r in analysis.collection_overlap(spark, folder).collect()]
        assert set(got) == _similar(_occurrences(folder).values()) and len(got) == len(set(got))


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_many_keys_of_a_few_rows_are_not_sent_to_every_task(spark):
    taxa = spark.createDataFrame([("t1", "Aba", 5), ("t2", "Abb", 5)], "oid string, nam string, rnk long").coalesce(1)
    assert "Broadcast" not in _plan(find_misspelt_names(taxa))


def _distance(a, b):
    (x, y), (u, v) = [[math.radians(d) for d in p] for p in (a, b)]
    points = [(math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)) for lo, la in ((x, y), (u, v))]
    return 6371 * 2 * math.asin(min(1, math.dist(*points) / 2))


def test_ranges_of_all_genera(spark, sf_small):
    from strata.plans.models import Models

    places = defaultdict(set)
    for r in Models(spark, sf_small).int_occurrences_enriched.select("taxon_name", "time_bin_start", "paleo_longitude", "paleo_latitude").collect():
        if None not in tuple(r) and abs(r[3]) <= 90:
            places[r[0].split(" ")[0], r[1]].add((r[2], r[3]))
    got = {(r.genus, r.bin_start): (r.n_places, r.max_distance_km) for r in analysis.genus_geographic_ranges(spark, sf_small).collect()}
    expected = {k: (len(own), max((_distance(a, b) for a, b in combinations(own, 2)), default=0)) for k, own in places.items()}
    assert set(got) == set(expected) and all(got[k] == pytest.approx(expected[k], abs=1e-2) for k in got)


def test_clades_equal_a_sum_over_members(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        paths = {r.taxon_id: r.path for r in lineage.taxon_lineage(spark, folder).collect()}
        by_taxon, members = defaultdict(list), defaultdict(set)
        for o in _occurrences(folder).values():
            by_taxon[o["tid"]].append(o)
        for taxon, path in paths.items():
            for above in path:
                members[above].add(taxon)
        assert {t["oid"] for t in _rows(folder, "taxa")} == set(members)
        for r in lineage.clade_totals(spark, folder).collect():
            own = [o for t in members[r.taxon_id] for o in by_taxon[t]]
            ages = [_midpoint(o) for o in own if _midpoint(o) is not None]
            assert tuple(r)[1:] == (len(members[r.taxon_id]), len(own), len({o["cid"] for o in own} - {None}),
                                    max(ages, default=None), min(ages, default=None))


def _one_slip(a, b):
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) == 1:
        return any(b[:k] + b[k + 1:] == a for k in range(len(b)))
    apart = [k for k in range(len(a)) if a[k] != b[k]] if len(a) == len(b) else []
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def test_misspelt_names_equal_all_pairs(spark):
    rng = random.Random(7)
    names = {"".join(rng.choices("abé", k=rng.randint(1, 5))) for _ in range(120)} | {"aa bb", "aabb", "aab b", "𝒳a", "𝒳b", "á"}
    taxa = [(f"t{k % 90}", f" {n.upper() if n.isascii() else n}\t", 5) for k, n in enumerate(sorted(names))] + [("t0", "ab", 3), ("t1", None, 5), ("t2", " ", 5), ("t3", "aa", None)]
    ids = defaultdict(set)
    for oid, name, rank in taxa:
        if name and name.strip() and rank:
            ids[rank, " ".join(name.lower().split())].add(oid)
    expected = {(r, *sorted((a, b)), len(ids[r, min(a, b)]), len(ids[r, max(a, b)])) for (r, a), (s, b) in combinations(ids, 2) if r == s and _one_slip(a, b)}
    got = [tuple(r) for r in find_misspelt_names(spark.createDataFrame(taxa + taxa[:5], "oid string, nam string, rnk long")).collect()]
    assert set(got) == expected and len(got) == len(expected)
