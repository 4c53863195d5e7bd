"""Polygon search, whole-granule orders, measures of any name and basin trends. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from polarframe.functions.geometry import sql_ring_literal
from polarframe.operators.catalog import footprint_meets_ring, search_granules
from polarframe.sources.profiles import PROFILE_SCHEMA, checked_profiles, measure_levels

SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]


@pytest.mark.parametrize(
    ("other", "meets"),
    [
        ([(-1, 1), (5, 1), (5, 2), (-1, 2), (-1, 1)], True),  # a bar across, no vertex inside the other
        ([(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)], True),  # wholly inside
        ([(-9, -9), (9, -9), (9, 9), (-9, 9), (-9, -9)], True),  # wholly around
        ([(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)], True),  # one corner in common
        ([(5, 0), (6, 0), (6, 4), (5, 4), (5, 0)], False),
        ([(6, 3), (6, 6), (3, 6), (4.5, 4.5), (6, 3)], False),  # envelopes overlap, areas don't
    ],
)
def test_rings_share_a_place(spark, other, meets):
    def test(a, b):
        rows = spark.range(1).select(F.expr(f"array({sql_ring_literal(a)})").alias("rings"), F.expr(sql_ring_literal(b)).alias("area"))
        return rows.select(footprint_meets_ring("area").alias("meets")).first()["meets"]

    assert test(SQUARE, other) == test(other[::-1], SQUARE) == meets


def test_measures_with_odd_names(spark):
    names = ["bbp700", None, "pressure", "bbp700", "bbp700_argoqc", "PH "]
    data = [["0.5", "None"], ["9", "9"], ["1", "2"], ["7", "7"], ["1", "None"], ["x", "8.1"]]
    profile = ("p_1", "2020-01-01T00:00:00Z", ("Point", [1.0, 5.0]), data, [names, ["m-1", "", "decibar"]])
    rows = measure_levels(checked_profiles(spark.createDataFrame([profile], PROFILE_SCHEMA))).collect()
    assert {tuple(r) for r in rows} == {
        ("p_1", 0, "bbp700", 0.5, 1, "m-1", 1.0), ("p_1", 0, "pressure", 1.0, None, "decibar", 1.0),
        ("p_1", 1, "pressure", 2.0, None, "decibar", 2.0), ("p_1", 1, "PH ", 8.1, None, None, 2.0),
    }
