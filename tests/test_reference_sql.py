"""Each job equals its reference SQL over the small tables and the odd-rows tables."""

import os

import pytest

from downfield.catalog import JOBS
from downfield.plans.reference_sql import reference_sql
from tests.conftest import data_root
from tests.frames import canonical, duckdb_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    cols, rows = spark_rows(JOBS[name](spark, base))
    ref_cols, ref_rows = duckdb_rows(base, reference_sql()[name])
    assert cols == ref_cols
    assert len(rows) == len(ref_rows)
    assert canonical(rows) == canonical(ref_rows)
