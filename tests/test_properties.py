"""Properties that hold for any input: order independence, idempotence, conservation."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import history as H
from strata.operators import incremental as W
from strata.operators.dedup import keep_first
from strata.plans.models import Models

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 3)),
                          st.sampled_from(["x", "y", None])), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.randoms())
def test_keep_first_ignores_input_order(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    schema = "k string, n long, v string"
    a = keep_first(spark.createDataFrame(rows, schema), ["k"], ["n"]).collect()
    b = keep_first(spark.createDataFrame(shuffled, schema).repartition(3), ["k"], ["n"]).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_keyed_merge_is_idempotent(spark, rows):
    schema = "k string, n long, v string"
    target = spark.createDataFrame([("a", 0, "t"), ("z", 1, None)], schema)
    batch = keep_first(spark.createDataFrame(rows, schema), ["k"], ["n"])
    once = W.incremental_merge(target, batch, "k")
    twice = W.incremental_merge(spark.createDataFrame(once.collect(), schema), batch, "k")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_repeating_a_snapshot_changes_nothing(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    snap = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    h1 = H.merge_run(None, snap, "k", ["v"], t1, "check", invalidate_deletes=True)
    h1 = spark.createDataFrame(h1.collect(), h1.schema)
    h2 = H.merge_run(h1, snap, "k", ["v"], t2, "check", invalidate_deletes=True)
    assert sorted(map(tuple, h1.collect()), key=str) == sorted(map(tuple, h2.collect()), key=str)
    opened = h2.where(F.col("dbt_valid_to").isNull()).groupBy("k").count().where("count > 1").count()
    assert opened == 0


def test_bin_totals_add_up_to_dated_rows(spark, odd_dir):
    m = Models(spark, odd_dir)
    dated = m.int_occurrences_enriched.where(F.col("time_bin_start").isNotNull()).count()
    total = m.mart_diversity_through_time.agg(F.sum("total_occurrences")).first()[0]
    assert total == dated
