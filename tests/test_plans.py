"""Physical plans of the models: no Python in the hot path, no cartesian products, every
window partitioned, and scans reading only the columns used."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from strata.plans.models import TABLE_MODELS, VIEW_MODELS, Models


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def top_level_groups(text: str) -> int:
    """Bracketed groups at the top level: a window's functions, partition keys and order keys
    (an unpartitioned window prints only two)."""
    depth, groups = 0, 0
    for ch in text:
        if ch == "[":
            groups += depth == 0
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    plan = plan_of(spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id"))))
    args = re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan)
    assert args and top_level_groups(args[0]) == 2


@pytest.mark.parametrize("model", VIEW_MODELS + TABLE_MODELS)
def test_model_plans_stay_in_the_jvm(spark, sf_small, model):
    plan = plan_of(Models(spark, sf_small).model(model))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, (model, banned)
    for args in re.findall(r"\(\d+\) Window\n(?:.*\n)*?Arguments: (.*)", plan):
        assert top_level_groups(args) == 3, (model, args)


def test_diversity_scan_is_pruned_and_filtered(spark, sf_small):
    plan = plan_of(Models(spark, sf_small).mart_diversity_through_time)
    occ_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema: struct<cid")]
    assert occ_scan and all(c not in occ_scan[0] for c in ("idn", "lng", "pm1", "flg", "rid:"))
    assert "Expand" in plan


def test_window_group_limit_runs_before_the_shuffle(spark, sf_small):
    from strata.jobs.analysis import collection_taxon_list

    plan = plan_of(collection_taxon_list(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan
