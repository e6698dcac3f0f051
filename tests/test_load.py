"""Tests for star schema loads to files and databases: order, atomicity, quarantine and restarts."""

import pytest

from marquee.audits.fact import star_integrity_check
from marquee.plans.staging import load_staged, star_transform
from marquee.plans.strict import star_load_or_fail
from marquee.star.model import (
    STAR_TABLES,
)

SINGLE_LOAD_ROW_COUNTS = [4, 3, 2, 3, 6]


def test_loads_staged_tables_individually(spark, small, folder):
    star_transform(spark, small, f"{folder}/stage")
    loaded_dfs = [
        load_staged(spark, f"{folder}/stage", table.name, folder)
        for table in STAR_TABLES
    ]
    assert [df.count() for df in loaded_dfs] == SINGLE_LOAD_ROW_COUNTS
    assert dict(loaded_dfs[0].dtypes)["FullDate"] == "date"
