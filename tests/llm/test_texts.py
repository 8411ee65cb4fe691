"""Chats, languages, benchmark items, tokens and scores."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import strata.llm.lm_scoring as lm_scoring
from corpus import documents, odd_texts, words
from pyspark.sql import functions as F
from strata.llm.chat_format import format_chats
from strata.llm.decontamination import best_match, find_benchmark_items
from strata.llm.language_id import identify_languages, labelled_sample
from strata.llm.packing import pack_documents, piece_lengths
from strata.llm.token_store import bits_for, pack_ids, read_token_store, unpack_ids, write_token_store
from tokenizers import Tokenizer

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 repeats 3, 5 starts like them and turns away.
    turns = ["hi", "hello", "how?", "so", "thanks"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", turns[t]) for c, n in ((1, 1), (2, 3), (3, 5), (4, 5)) for t in range(n)]
    rows += [(5, 0, "user", "hi"), (5, 1, "assistant", "bye"), (6, 0, None, None), (6, None, "user", "first<|im_end|>"),
             (3, 0, "user", "hi"), (None, 0, "user", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("place", F.lit("x"))
    got = {r["conv_id"]: r for r in format_chats(table).collect()}
    assert {c: (r["n_turns"], r["n_copies"]) for c, r in got.items()} == {3: (5, 2), 5: (2, 1), 6: (2, 1)}
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nbye<|im_end|>\n"
    assert got[6]["text"] == "<|im_start|>user\nfirst<| im_end |><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    assert format_chats(table.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    found = identify_languages(table, learned).join(table.where(~learned), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark):
    rows = documents(spark, [(1, None), (2, ""), (3, "12 %"), (4, "wort und wort"), (None, "wort")]).withColumn("lang", F.lit("de"))
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_languages(rows).collect()}
    assert got == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("und", 0.0), 4: ("de", 1.0), None: ("de", 1.0)}
    unlabelled = identify_languages(rows.withColumn("lang", F.lit(None).cast("string")))
    assert {r["doc_id"]: r["lang_pred"] for r in unlabelled.collect()} == {1: "und", 2: "und", 3: "und", 4: None, None: None}
    assert identify_languages(rows.limit(0)).count() == 0


def test_repeated_ids_are_learned_once(spark):
    rows = [(k % 3, f"text {k}", "de" if k % 3 else "fr") for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["lang"] for r in labelled_sample(table, F.lit(True), 50, 512).collect()) == ["de", "de", "fr"]
    many = spark.range(5000).selectExpr("id AS doc_id", "'wort' AS text", "if(id < 4900, 'de', 'fr') AS lang")
    sizes = {r["lang"]: r["count"] for r in labelled_sample(many, F.lit(True), 200, 512).groupBy("lang").count().collect()}
    assert sizes == {"de": 200, "fr": 100}


def edit_distance_in(item: str, text: str) -> int:
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=rng.randint(low, 40))) for low in (1, 0))
        assert best_match(item, text) == edit_distance_in(item, text)


def test_benchmark_items_are_found_despite_edits(spark):
    rng = random.Random(5)
    item, other, noise = (" ".join(words(rng, n)) for n in (40, 40, 300))
    spoilt = item[:20] + "X" + item[21:60] + item[62:]
    texts = [(1, f"{noise} {item.upper()}\n{noise}"), (2, noise + spoilt), (3, noise), (4, None), (5, ""), (6, "kurz"),
             (7, noise + " kurz"), (8, item[:len(item) // 2]), (1, f"{noise} {item.upper()}\n{noise}")]
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (5, "Kurz"), (1, item)], "item_id int, text string")
    got = sorted(tuple(r)[:3] for r in find_benchmark_items(documents(spark, texts), items).collect())
    assert got == [(1, 1, 0), (1, 1, 0), (2, 1, 3), (6, 5, 0), (7, 5, 0)]
    assert find_benchmark_items(documents(spark, texts), items.limit(0)).count() == 0


def test_short_items_are_found_between_words(spark):
    items = spark.createDataFrame([(1, "the capital of peru"), (2, "lima"), (3, "what is the capital of peru")], "item_id int, text string")
    texts = [(1, "Q: What is the  capital of Peru? A: Lima."), (2, "preliminary"), (3, "what is the kapital of peru"), (4, "LIMA")]
    got = {tuple(r) for r in find_benchmark_items(documents(spark, texts), items).collect()}
    assert got == {(1, 1, 0, 19, 40), (1, 2, 0, 4, 40), (1, 3, 0, 27, 40), (3, 3, 1, 27, 27), (4, 2, 0, 4, 4)}


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 777).astype(np.uint64)
    packed = pack_ids(ids, bits)
    assert (unpack_ids(packed, bits, 0, 777) == ids).all()
    assert (unpack_ids(packed, bits, 130, 65) == ids[130:195]).all()
    assert bits_for(1 << bits) == bits


def test_token_store_round_trip(spark, tmp_dir):
    texts = [*odd_texts(), (20, "Don't SHOUT<|endoftext|>\x01 \x01 ok")]
    write_token_store(documents(spark, texts), f"{tmp_dir}/store", VOCABULARY, block_ids=500)
    got = [tuple(r) for r in read_token_store(spark, f"{tmp_dir}/store").orderBy("start").collect()]
    tokenizer, start = Tokenizer.from_file(VOCABULARY), 0
    for (doc_id, at, n, crc, ids), (own_id, text) in zip(got, sorted(texts, key=lambda t: (t[0] is not None, t[0])), strict=True):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (doc_id, at, n, ids) == (own_id, start, len(expected), expected)
        assert crc == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += n


def test_packed_pieces_make_up_their_documents(spark):
    rows = pack_documents(documents(spark, odd_texts()[:14]), VOCABULARY, longest=64).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in odd_texts()[:14]:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert [i for r in own for i in r["ids"]] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["length"] for r in own] == piece_lengths(own[0]["doc_tokens"], 64)
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert pack_documents(documents(spark, []), VOCABULARY).count() == 0


@pytest.mark.parametrize("carried", [3, 1 << 18])
def test_scores_against_counts(spark, monkeypatch, carried):
    monkeypatch.setattr(lm_scoring, "CARRIED", carried)
    texts = odd_texts()
    learned = [t for i, t in texts if i is not None and i % 3]
    count = Counter(w for t in learned for w in [*(t or "").lower().split(), None])
    total, distinct = sum(count.values()), len(count)
    got = lm_scoring.score_texts(documents(spark, texts), F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()
    assert len(got) == len(texts)
    for row in got:
        own = [*(dict(texts)[row["doc_id"]] or "").lower().split(), None]
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(count[w] > 0 for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_equal_texts_have_equal_scores_wherever_they_stand(spark):
    texts = [(k, t) for k, t in enumerate(["der hund lief", "x", "der hund lief", "ganz andere worte", "der hund lief", "", "der hund lief"])]
    rows = lm_scoring.score_texts(documents(spark, texts).coalesce(1)).collect()
    assert len({r["score"] for r in rows if texts[r["doc_id"]][1] == "der hund lief"}) == 1
    classes = np.array([5, 6, 7, 0, 8, 0, 9, 3, 0])  # three texts, each closed by an end
    seen = lm_scoring.contexts(classes, np.array([0, 4, 6, 9]))
    assert [divmod(int(c), lm_scoring.CLASSES) for c in seen] == [(0, 0), (5, 0), (6, 5), (7, 6), (0, 0), (8, 0), (0, 0), (9, 0), (3, 9)]


def test_scores_without_training_texts(spark):
    assert lm_scoring.score_texts(documents(spark, [])).count() == 0
    rows = lm_scoring.score_texts(documents(spark, [(1, "ein wort")]), F.lit(False)).collect()
    assert [(r["n_tokens"], r["n_known"], r["base_score"]) for r in rows] == [(3, 0, 0.0)]


def test_model_learns_and_is_normalised():
    # Made-up steps: after 5 comes 6 or 7, after 9 comes 8, whatever stands before.
    rng = np.random.default_rng(1)
    size = lm_scoring.CLASSES
    near, far = rng.choice([5, 9], 5000), rng.integers(0, 20, 5000)
    target = np.where(near == 5, rng.choice([6, 7], 5000), 8)
    weights = np.bincount(target, minlength=size) + 1e-6
    tables = lm_scoring.train((near * size + far) * size + target, weights, updates=300).tables()
    for a, b in [(5, 3), (9, 0), (1000, 7)]:
        chances = 10 ** lm_scoring.log_probabilities(tables, np.full(size, a * size + b), np.arange(size))
        scores = np.exp(tables[0][a].astype(float) + tables[1][b])
        assert chances.sum() == pytest.approx(1, abs=1e-3) and chances == pytest.approx(scores / scores.sum(), rel=1e-3, abs=1e-9)
    after_5, after_9 = (10 ** lm_scoring.log_probabilities(tables, np.full(3, c * size + 3), np.array([6, 7, 8])) for c in (5, 9))
    assert after_5[:2].min() > 0.35 and after_9[2] > 0.9


def test_every_step_of_every_text_is_learned_from(spark):
    texts = documents(spark, [(k, "a b c a b") for k in range(3000)] + [(-1, "a c")]).repartition(3)
    vocabulary = lm_scoring.Vocabulary.of(lm_scoring.count_tokens(texts))
    pairs = lm_scoring.count_pairs(texts, vocabulary).collect()
    size = lm_scoring.CLASSES ** 2
    assert [sum(r["n"] for r in pairs if r["pair"] // size == kind) for kind in range(3)] == [3000 * 6 + 3] * 3
    assert sorted(r["n"] for r in pairs if r["pair"] // size == 0) == [1, 1, 3000, 3000, 3000, 3001, 6000]


def test_held_out_texts_are_likelier_than_by_counts(spark, sf_mid):
    table = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    learned = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    scores = lm_scoring.score_texts(table, learned).join(table.where(~learned), "doc_id")
    row = scores.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    print("log10 a token, model and counts:", *row)
    assert row[0] > row[1] + 0.2
