"""Stored trend counts: equal to a direct count, and kept so by adding what each load brings."""

from __future__ import annotations

import pytest
from hirescope.plans.market import SKILL_TREND_ROLLUP_SQL, skill_trend_rollup_job
from hirescope.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_equal_a_direct_count(spark, scale):
    assert_same(skill_trend_rollup_job(spark, data_dir(scale)), duck(data_dir(scale)), SKILL_TREND_ROLLUP_SQL)
