"""JDBC read options (no database is reachable in tests, so only the split is checked)."""

import pytest

from tickbars.sources.jdbc import id_range_options


def test_id_ranges_cover_the_bounds():
    opts = id_range_options("timeseries", 100, 199, 4)
    assert opts == {
        "dbtable": "timeseries",
        "partitionColumn": "id",
        "lowerBound": "100",
        "upperBound": "200",
        "numPartitions": "4",
    }


def test_id_ranges_need_a_partition():
    with pytest.raises(ValueError):
        id_range_options("timeseries", 1, 2, 0)
