"""Searches and orders by outline against brute force over every pair. Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from polarframe.operators.regions import outlines_meeting_footprints

RINGS = "region_id string, part int, rings array<array<struct<lon: double, lat: double>>>"


SQUARE = [(0, 0), (8, 0), (8, 8), (0, 8), (0, 0)]
HOLE = [(2, 2), (6, 2), (6, 6), (2, 6), (2, 2)]
AT_DATE_LINE = [(178, 0), (-178, 0), (-178, 4), (178, 4), (178, 0)]


@pytest.mark.parametrize(
    ("rings", "footprint", "expected"),
    [
        ([SQUARE, HOLE], [(3, 3), (5, 3), (5, 5), (3, 3)], False),  # wholly in the hole
        ([SQUARE, HOLE], [(3, 3), (6, 3), (5, 5), (3, 3)], True),  # touches the hole's edge
        ([SQUARE, HOLE], [(-9, -9), (20, -9), (20, 20), (-9, 20), (-9, -9)], True),  # wholly around
        ([SQUARE, HOLE], [(6.5, 1), (7, 1), (7, 1.5), (6.5, 1)], True),  # wholly between outline and hole
        ([SQUARE], [(8, 8), (9, 8), (9, 9), (8, 8)], True),  # one corner in common
        ([SQUARE], [(8.001, 0), (9, 0), (9, 9), (8.001, 0)], False),
        ([AT_DATE_LINE], [(-179, 1), (-178.5, 1), (-178.5, 2), (-179, 1)], True),
        ([AT_DATE_LINE], [(-177.9, 1), (-170, 1), (-170, 2), (-177.9, 1)], False),
        ([[(170, 0), (180, 0), (180, 4), (170, 4)]], [(-180, 1), (-179, 1), (-179, 2), (-180, 1)], True),  # touches on the date line
    ],
)
def test_areas_share_a_place(spark, rings, footprint, expected):
    outline = spark.createDataFrame([("r", 0, [[(float(x), float(y)) for x, y in ring] for ring in rings])], RINGS)
    ring = F.expr("array(" + ", ".join(f"named_struct('x', {float(x)}D, 'y', {float(y)}D)" for x, y in footprint) + ")")
    for direction in (ring, F.reverse(ring)):
        granule = spark.range(1).select(F.lit("g").alias("granule_id"), F.array(direction).alias("rings"))
        assert outlines_meeting_footprints(outline, granule).count() == int(expected)


def test_footprints_with_several_rings(spark):
    """A granule comes once for each outline, though several of its rings lie there, and no ring is compared with others before the joins."""
    square = lambda x, y, size: [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]
    outlines = spark.createDataFrame([(r, k, [[(float(x), float(y)) for x, y in square(*at)]]) for r, k, *at in
                                      [("big", 0, 0, 0, 8), ("big", 1, 4, 4, 8), ("small", 0, 20.2, 20.2, 0.1), ("small", 1, 20.6, 20.6, 0.1)]], RINGS)
    rings = [("inside", [(1, 1, 1), (5, 5, 1), (5, 5, 1)]), ("around", [(19, 19, 4), (19, 19, 4)]), ("away", [(40, 40, 1)]), (None, [(2, 2, 1), (6, 6, 1)]), ("empty", [])]
    granules = spark.createDataFrame(
        [(g, [[(float(x), float(y)) for x, y in square(*at)] for at in places]) for g, places in rings],
        "granule_id string, rings array<array<struct<x: double, y: double>>>",
    )
    found = outlines_meeting_footprints(outlines, granules)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([("big", "inside"), ("big", None), ("small", "around")], key=str)
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
