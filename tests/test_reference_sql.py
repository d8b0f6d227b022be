"""Every job with reference SQL returns the same multiset of rows as DuckDB running that SQL."""

import os

import pytest

from eventide.plans import reference_sql, reference_sql_names
from eventide.plans.registry import JOBS

from compare import assert_same

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} missing")
    assert_same(JOBS[name](spark, data_dir), data_dir, reference_sql(name))
