"""Outlines drawn with many vertices: few edges to test per point, and the same points inside. Rows are made up for the tests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from polarframe.operators import regions

RINGS = "region_id string, part int, rings array<array<struct<lon: double, lat: double>>>"


def ragged_ring(radius, n=400):
    """A closed ring around (-50, 70) whose distance from there jumps up and down."""
    ring = [
        (-50 + radius * (1 + 0.05 * (k % 3)) * math.cos(2 * math.pi * k / n), 70 + radius * math.sin(2 * math.pi * k / n))
        for k in range(n)
    ]
    return [*ring, ring[0]]


def test_points_are_tested_against_few_edges(spark):
    outlines = spark.createDataFrame([("fine", 0, [ragged_ring(0.2)])], RINGS)
    cells = regions.part_cells(regions.prepared_parts(outlines))
    strips = regions.with_strips(cells, regions.CELL_SIZE).select(F.explode("strips.edges").alias("edges"))
    assert cells.agg(F.max(F.size("edges"))).first()[0] > 100
    assert strips.agg(F.max(F.size("edges"))).first()[0] < 40


def test_matches_are_not_shuffled(spark, tmp_path):
    """Only points are dealt out anew, not their matches, which are many more."""
    # Stored, so that Spark knows how small the outlines are.
    spark.createDataFrame([("fine", 0, [ragged_ring(0.2)])], RINGS).write.parquet(f"{tmp_path}/outlines")
    outlines = spark.read.parquet(f"{tmp_path}/outlines")
    points = spark.range(10**7).select("id", (F.col("id") / 10**7 - 50).alias("lon"), (F.col("id") / 10**7 + 70).alias("lat"))
    plan = regions.subset_by_regions(points, outlines, key=["id"])._jdf.queryExecution().executedPlan().toString()
    above_join = plan[: plan.index("Join")]
    assert "Exchange" not in above_join


def test_matches_beside_many_outlines_are_not_compared(spark):
    """With outlines too many to broadcast, points are still told apart before the join, not their matches after it."""
    outlines = spark.createDataFrame([("fine", 0, [ragged_ring(0.2)])], RINGS)
    points = spark.range(1000).select("id", (F.col("id") / 1000 - 50).alias("lon"), F.lit(70.0).alias("lat"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = regions.subset_by_regions(points, outlines, key=["id"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    above_join = plan[: plan.index("SortMergeJoin")]
    assert "Exchange" not in above_join and "Aggregate" not in above_join


def test_keys_given_at_several_places(spark):
    """A key meets each outline once, whether it comes twice at a place or at several, and nulls are a key like others."""
    squares = [("west", -50.4), ("east", -49.9)]
    outlines = spark.createDataFrame(
        [(name, 0, [[(w, 70.0), (w + 0.4, 70.0), (w + 0.4, 70.4), (w, 70.4), (w, 70.0)]]) for name, w in squares], RINGS
    )
    places = [("copy", -50.3), ("copy", -50.3), ("near", -50.3), ("near", -50.1), ("far", -50.3), ("far", -49.6), ("half", -49.6),
              ("half", 10.0), (None, -50.3), (None, -50.1), (None, -49.6), ("nowhere", None)]
    points = spark.createDataFrame([(name, lon, 70.2) for name, lon in places], "name string, lon double, lat double")
    found = regions.subset_by_regions(points, outlines, key=["name"]).collect()
    want = [("west", "copy"), ("west", "near"), ("west", "far"), ("east", "far"), ("east", "half"), ("west", None), ("east", None)]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_points_are_told_apart_by_a_sort(spark):
    """A task holds each point once, in sorted order, instead of in two tables of groups."""
    outlines = spark.createDataFrame([("fine", 0, [ragged_ring(0.2)])], RINGS)
    points = spark.range(1000).select("id", (F.col("id") / 1000 - 50).alias("lon"), F.lit(70.0).alias("lat"))
    plan = regions.subset_by_regions(points, outlines, key=["id"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [id" not in plan and "Window" in plan


def test_matches_with_their_position_are_not_compared(spark):
    """A point in two parts of an outline gives one row, without a comparison of all matches after the join."""
    parts = [[(w, 70.0), (w + 0.1, 70.0), (w + 0.1, 70.1), (w, 70.1), (w, 70.0)] for w in (-50.2, -50.15)]
    outlines = spark.createDataFrame([("pair", k, [ring]) for k, ring in enumerate(parts)], RINGS)
    places = [("first", -50.18), ("both", -50.12), ("both", -50.12), ("second", -50.07), ("none", -50.03)]
    points = spark.createDataFrame([(name, lon, 70.05) for name, lon in places], "name string, lon double, lat double")
    found = regions.subset_by_regions(points, outlines, key=["name", "lon", "lat"])
    assert sorted(r.name for r in found.collect()) == ["both", "first", "second"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Join")]


def test_strips_are_made_where_cells_are_grouped(spark):
    """Strips are several times as large as the edges they are made of, so only edges are dealt out."""
    outlines = spark.createDataFrame([("fine", 0, [ragged_ring(0.2)])], RINGS)
    points = spark.range(1000).select("id", (F.col("id") / 1000 - 50).alias("lon"), F.lit(70.0).alias("lat"))
    plan = regions.subset_by_regions(points, outlines, key=["id", "lon", "lat"])._jdf.queryExecution().optimizedPlan().toString()
    dealt = next(line for line in plan.splitlines() if "RepartitionByExpression [region_id" in line and "cx" in line)
    above, below = plan.split(dealt)
    assert "AS strips" in above and "AS strips" not in below
