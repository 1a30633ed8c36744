"""Physical plans: series windows are partitioned by area and share one shuffle; no Python stages."""

from __future__ import annotations

import re

import pytest

from kilowave.plans import features as feat
from kilowave.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("spec", [feat.DEFAULT_SPEC, feat.WIDE_SPEC], ids=["default", "wide"])
def test_training_table_windows_share_one_area_shuffle(spark, sf_small, spec):
    clean = jobs.clean_panel(spark, sf_small)
    table = feat.training_table(
        feat.feature_table(clean, jobs.areas(spark, sf_small), jobs.holidays(spark, sf_small), spec), spec)
    plan = _plan(table)
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    big = [s for s in shuffles if s.startswith("area")]
    assert len(big) == 1, shuffles
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window" in plan


def test_quarantine_reads_only_needed_columns(spark, sf_small):
    from kilowave.sources import feeds, tables

    lines = tables.read_table(spark, sf_small, "feed_points")
    plan = _plan(feeds.quarantine(lines))
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in read.split(",")) == {"batch_id", "line_no", "area", "feed", "ts_text"}
