"""Parameter validation and the adaptive spread."""

import pytest

from pluvio.operators import grids, resample
from pluvio.operators.keys import spread
from tests.fixtures import BOUNDARY_ROWS, frame


def test_spread_leaves_wide_inputs_alone(spark):
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 3)
    assert spread(wide) is wide
    narrow = spark.range(100).coalesce(1)
    assert spread(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in spread(narrow).collect()) == list(range(100))


def test_bad_spines_are_rejected(spark):
    df = frame(spark, BOUNDARY_ROWS)
    with pytest.raises(ValueError):
        resample.bucket_totals(df, "2024-01-29 10:00:30", 15, 4)  # origin not on a whole minute
    with pytest.raises(ValueError):
        resample.bucket_totals(df, "2024-01-29 10:00:00", 0, 4)
    with pytest.raises(ValueError):
        grids.SlotLayout.build(7)  # does not divide the day
    with pytest.raises(ValueError):
        grids.SlotLayout.build(5, "sparse")


def test_legacy_layouts():
    five = grids.SlotLayout.build(5, "legacy")
    assert len(five.slots) == 277 and five.labels[:2] == ["00:00:00", "01:00:00"] and five.zeroed == (287,)
    quarter = grids.SlotLayout.build(15, "legacy")
    assert len(quarter.slots) == 93 and quarter.zeroed == (95,)
    assert grids.SlotLayout.build(60, "legacy") == grids.SlotLayout.build(60, "full")
