"""Occurrences under the taxonomy in force, and taxa found by name, against plain lookups."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pandas as pd

from strata.jobs import lineage as jobs
from strata.plans.taxonomy import RANKS, resolve_unlinked_occurrences
from tests.test_loads import _clean


def _rows(folder, table):
    frame = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    return [{k: _clean(v) for k, v in r.items()} for r in frame.to_dict("records")]


def test_higher_taxa_follow_the_senior(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        ranks = defaultdict(set)
        for t in _rows(folder, "taxa"):
            ranks[t["oid"]].add(t["rnk"])
        paths = {r.taxon_id: r.path for r in jobs.taxon_lineage(spark, folder).collect()}
        seniors = {r.taxon_id: r.senior_taxon_id for r in jobs.synonym_resolution(spark, folder).collect()}
        expected = set()
        for o in _rows(folder, "occurrences"):
            senior = seniors.get(o["tid"], o["tid"])
            above = [next((i for i in paths.get(senior, []) if code in ranks[i]), None) for code in RANKS.values()]
            expected.add((o["oid"], o["tid"], senior, *above))
        got = [tuple(r) for r in jobs.reclassify_occurrences(spark, folder).collect()]
        assert set(got) == expected and len(got) == len(expected)
        assert any(s is not None and t != s for _, t, s, *_ in got)


def _plain_match(idn, names):
    words = [w for w in re.split("[ \t\r\n]+", idn.lower()) if w and w not in ("?", "cf.", "aff.", "n.", "sp.")]
    for level, code, key in (("species", 3, words[:2]), ("genus", 5, words[:1])):
        found = names.get((code, tuple(key)), set()) if len(key) == (2 if code == 3 else 1) else set()
        if found:
            return level, len(found), min(found) if len(found) == 1 else None
    return "none", 0, None


def _index(taxa):
    names = defaultdict(set)
    for oid, nam, rnk in taxa:
        if nam is not None:
            names[rnk, tuple(w for w in re.split("[ \t\r\n]+", nam.lower()) if w)].add(oid)
    return names


def test_unlinked_occurrences_equal_a_lookup(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        names = _index((t["oid"], t["nam"], t["rnk"]) for t in _rows(folder, "taxa"))
        expected = {(o["oid"], o["idn"], *_plain_match(o["idn"], names)) for o in _rows(folder, "occurrences")
                    if o["tid"] is None and o["idn"] is not None}
        assert {tuple(r) for r in jobs.resolve_unlinked_occurrences(spark, folder).collect()} == expected


def test_names_that_several_taxa_bear(spark):
    # Made-up names: an ambiguous genus, a species with odd spacing, names that are only remarks.
    taxa = [("t1", "Aba", 5), ("t2", "ABA ", 5), ("t3", "Aba\tmira", 3), ("t3", "Aba mira", 3), ("t4", "Aba mira", 5), ("t5", None, 5), ("t6", "", 5)]
    idns = ["aba  cf. MIRA extra", "Aba sp.", "? n. sp.", "", "Aba nova", "Other", " Aba\n"]
    occurrences = [(f"o{k}", None, n) for k, n in enumerate(idns)] + [("o9", "t1", "Aba"), ("o8", None, None), ("o1", None, idns[1])]
    found = resolve_unlinked_occurrences(spark.createDataFrame(occurrences, "oid string, tid string, idn string"),
                                         spark.createDataFrame(taxa, "oid string, nam string, rnk long"))
    got = {r[0]: tuple(r)[2:] for r in found.collect()}
    assert got == {"o0": ("species", 1, "t3"), "o1": ("genus", 2, None), "o2": ("none", 0, None), "o3": ("none", 0, None),
                   "o4": ("genus", 2, None), "o5": ("none", 0, None), "o6": ("genus", 2, None)}
