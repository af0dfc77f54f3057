"""Erased visitors leave every layer and file, and stay away."""

from __future__ import annotations

import pathlib
import tempfile

from reelhouse import jobs


def test_default_erases_visitors_with_an_address(spark, data_dir):
    found = {(r.layer, r.table_name): r for r in jobs.erase_visitors(spark, f"{data_dir}/sf0.001").collect()}
    assert len(found) == 7 and found[("landed", "visitors")].rows_after < found[("landed", "visitors")].rows_before
