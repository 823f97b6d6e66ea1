"""Every job with a plain-SQL statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from kinrate.plans import jobs
from kinrate.plans.jobs_sql import NESTED, SCALAR
from tests.compare import assert_same_rows

NAMES = sorted(SCALAR) + sorted(NESTED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    sql = SCALAR.get(name) or NESTED[name]
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, sql, name)
