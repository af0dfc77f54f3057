"""Every query with reference SQL returns the same rows as that SQL, on small and odd tables."""

from __future__ import annotations

import pytest

from reelhouse import jobs
from reelhouse.operators import oracle
from tests.frames import assert_same, duckdb_result

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", oracle.query_names())
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}" if folder != "odd" else f"{data_dir.rstrip('/')}/odd"
    expected = duckdb_result(oracle.reference_sql(name), root)
    assert_same(getattr(jobs, name)(spark, root), expected)
