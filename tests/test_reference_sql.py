"""Each job with a reference SQL statement returns exactly that statement's rows (DuckDB)."""

from __future__ import annotations

import pytest

from hirescope.plans import monitoring
from tests.compare import assert_same, duck


UNCAPPED_BATCH_RANKS_SQL = """
with v as (select distinct id, seq, source, environment,
                  timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as slot_start
           from posting_versions)
select id, source, environment, slot_start,
       cast(row_number() over (partition by source, environment, slot_start order by seq, id) as integer) as rank
from v
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_uncapped_batch_ranks(spark, scale):
    """Without a cap every row is ranked, numbered by one global sort instead of a window."""
    from tests.conftest import data_dir
    tables = data_dir(scale)
    assert_same(monitoring.first_n_per_batch_job(spark, tables, n=None), duck(tables), UNCAPPED_BATCH_RANKS_SQL)
