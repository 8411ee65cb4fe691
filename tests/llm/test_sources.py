"""Differences between the sources of a corpus, against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import strata.llm.source_divergence as source_divergence
from corpus import words
from strata.llm.source_divergence import compare_sources, terms_of

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string, rank string, n string"


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows: list[tuple], least: int, top: int) -> list[tuple]:
    rows = [(lang or "", source or "", Counter(terms(text))) for _, text, lang, source, *_ in rows]
    out = []
    for lang in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == lang]
        docs = Counter(t for _, _, c in mine for t in c)
        kept = sorted(t for t in docs if docs[t] >= least)
        counts = defaultdict(Counter)
        for _, source, c in mine:
            counts[source].update(c)
            counts[None].update(c)
        share = {s: [1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept] for s, c in counts.items()}
        for s in set(counts) - {None}:
            pair = [(sum(abs(p - q) for p, q in zip(share[s], share[o])), o) for o in set(counts) - {None, s}]
            term = [(p - q, t) for p, q, t in zip(share[s], share[None], kept) if counts[s][t] and p > q]
            for part, found in (("pair", pair), ("term", term)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found, 1) if part == "pair" or k <= top]
    return sorted(out)


@pytest.mark.parametrize("held", [20, 1_000_000])
def test_differences_equal_a_direct_count(spark, monkeypatch, held):
    monkeypatch.setattr(source_divergence, "_HELD", held)
    rng = random.Random(2)
    common = words(rng, 40) + ["Größe", "naïve-x", "ÀB", "a b", "漢字 か"]
    rows = [(k, " ".join(rng.choices(common, k=rng.randint(0, 30))) + rng.choice([". ", "1", "Z "]), rng.choice(["xx", "yy", None, ""]),
             rng.choice(["s1", "s1", "s1", "s2", "s3", None]), "t", "r", "n") for k in range(150)]
    rows += [(200, None, "xx", "silent", "", "", ""), (201, "", "zz", "one", "", "", ""), (202, "?!", "zz", "two", "", "", ""), rows[0]]
    got = sorted(tuple(r) for r in compare_sources(spark.createDataFrame(rows, SCHEMA), min_documents=5, top=7).collect())
    assert got == expected(rows, 5, 7)
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("length", [1, 3, 7, 1 << 20])
def test_long_texts_are_read_in_slices(monkeypatch, length):
    monkeypatch.setattr(source_divergence, "_SLICE", length)
    text = "Ab cde  éèê, fffffffffffffff\nG h-1 ü"
    assert [t.decode() for part in terms_of(text.encode()) for t in part] == terms(text)
