"""Exact, near and partial duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import strata.llm.suffix_collection as suffix_collection
import xxhash
from corpus import documents, odd_texts, words
from strata.llm.components import connected_components
from strata.llm.exact_dedup import group_equal_texts
from strata.llm.repeats import LOWEST_ID
from strata.llm.simhash_dedup import fingerprint, near_duplicates, near_links
from strata.llm.substring_dedup import remove_repeated_words
from strata.llm.suffix_dedup import remove_repeated_bytes


def in_order(texts):
    return sorted(texts, key=lambda t: LOWEST_ID if t[0] is None else t[0])


def test_equal_texts_keep_the_longest_then_the_first(spark):
    texts = [(3, "a b"), (1, "ab"), (2, " a b "), (9, " a b "), (4, None), (5, ""), (6, " \n"), (7, "A b"), (None, "solo")]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in group_equal_texts(documents(spark, texts)).collect()}
    assert got == {3: (2, 4, False), 1: (2, 4, False), 2: (2, 4, True), 9: (2, 4, False), 4: (6, 3, False),
                   5: (6, 3, False), 6: (6, 3, True), 7: (7, 1, True), None: (None, 1, True)}


def test_equal_texts_of_an_empty_table(spark):
    assert group_equal_texts(documents(spark, [])).count() == 0


def test_fingerprints_of_short_texts():
    assert fingerprint(b"") == fingerprint(b" \n") == 0
    assert fingerprint(b"One Two") == fingerprint(b"one\ttwo")
    long = " ".join(words(random.Random(1), 500)).encode()
    assert fingerprint(long, chunk=7) == fingerprint(long)


@pytest.mark.parametrize("tile", [4, 16_384])
def test_near_links_give_the_components_of_all_pairs(spark, tile):
    rng = random.Random(tile)
    prints = {0, (1 << 64) - 1}
    for _ in range(25):
        one = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 4, 12])):
            prints.add(one)
            for _ in range(rng.randint(1, 4)):
                one ^= 1 << rng.randrange(64)
    table = sorted(prints)
    owner = {p: p for p in table}
    for a in table:
        for b in table:
            if (a ^ b).bit_count() <= 3 and owner[a] != owner[b]:
                old, new = owner[a], owner[b]
                owner = {p: new if o == old else o for p, o in owner.items()}
    signed = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in table], "fingerprint long")
    found = {r["node"] % (1 << 64): r["component"] for r in connected_components(near_links(signed, 3, tile)).collect()}
    for a in table:
        for b in table:
            assert (owner[a] == owner[b]) == (found.get(a, ("own", a)) == found.get(b, ("own", b)))


def test_near_duplicates_name_the_smallest_id(spark):
    base = words(random.Random(2), 2000)
    texts = [(8, " ".join(base)), (5, " ".join([*base[:-1], "anders"])), (7, "etwas ganz anderes hier"), (2, None), (3, "")]
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == {8: 5, 5: 5, 7: 7, 2: 2, 3: 2}
    assert got[2]["fingerprint"] == "0" * 16
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).selectExpr("id * 37 % 61 as a", "(id + 1) * 37 % 61 as b")
    assert {r["component"] for r in connected_components(chain).collect()} == {0}


def test_repeated_words_against_brute_force(spark):
    texts, window, first = odd_texts(), 50, {}
    expected = []
    for doc_id, text in in_order(texts):
        own = (text or "").split()
        order, gone = LOWEST_ID if doc_id is None else doc_id, [False] * len(own)
        for p in range(len(own) - window + 1):
            if first.setdefault(tuple(own[p:p + window]), order) < order:
                gone[p:p + window] = [True] * window
        kept = " ".join(w for w, out in zip(own, gone) if not out)
        expected.append((doc_id, len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    got = [tuple(r) for r in remove_repeated_words(documents(spark, texts), window).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(row[2] > 0 for row in expected) > 4
    assert remove_repeated_words(documents(spark, [])).count() == 0


def test_repeated_bytes_against_brute_force(spark):
    texts, window, first = odd_texts(), 100, {}
    expected = []
    for doc_id, text in in_order(texts):
        own = (text or "").encode()
        order, change = LOWEST_ID if doc_id is None else doc_id, np.zeros(len(own) + 1, int)
        for p in range(len(own) - window + 1):
            if first.setdefault(own[p:p + window], (order, p)) < (order, p):
                change[[p, p + window]] += 1, -1
        gone = np.cumsum(change[:-1]) > 0
        kept = np.frombuffer(own, np.uint8)[~gone].tobytes()
        runs = int((np.diff(gone.astype(int), prepend=0) > 0).sum())
        expected.append((doc_id, len(own), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
    got = [(*r[:5], bytes(r[5])) for r in remove_repeated_bytes(documents(spark, texts), window).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert remove_repeated_bytes(documents(spark, [])).count() == 0


@pytest.mark.parametrize("part", [7, 1 << 22])
def test_sorted_suffixes_group_equal_windows(monkeypatch, part):
    monkeypatch.setattr(suffix_collection, "PART", part)
    rng = random.Random(part)
    for _ in range(25):
        window = rng.choice([3, 6])
        texts = [bytes(rng.choices(b"abc", k=rng.randint(0, 30))) for _ in range(rng.randint(1, 9))] + [b"abcabc"]
        bounds = np.cumsum([0, *map(len, texts)])
        groups = suffix_collection.group_equal_windows(np.frombuffer(b"".join(texts), np.uint8), bounds, window)
        strings = [t[p:p + window] for t in texts for p in range(len(t) - window + 1)]
        assert len(set(zip(groups.tolist(), strings))) == len(set(strings)) == len(set(groups.tolist()))


def test_long_words_of_two_letters_are_told_apart(spark):
    # Made-up words that swap two letters in a pattern known to defeat sums of powers.
    one = "".join("ab"[k.bit_count() % 2] for k in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = words(random.Random(9), 49)
    rows = remove_repeated_words(documents(spark, [(1, " ".join([one, *rest])), (2, " ".join([other, *rest]))]), window=50).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_fingerprints_follow_their_definition():
    rng = random.Random(12)
    for n in (1, 2, 3, 4, 40, 400):
        text = "  ".join(words(rng, n)) + " É\tB c"
        own = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        own = re.findall("[^\x20\x09-\x0D]+", own)
        shingles = [" ".join(own[k:k + 3]) for k in range(max(1, len(own) - 2))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert fingerprint(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
