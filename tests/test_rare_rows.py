"""Rows that are rare in real tables, with expected results written by hand. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from polarframe.functions.geometry import in_bbox
from polarframe.operators.catalog import search_granules
from polarframe.operators.regions import clean_regions, region_bounds
from polarframe.sources import sinks

RINGS = "region_id string, part int, rings array<array<struct<lon:double,lat:double>>>"
SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]


def test_null_ring_hides_nothing(spark):
    outlines = spark.createDataFrame([("a", 0, [SQUARE, None]), ("b", 0, [[*SQUARE[:3], (0.0, 95.0), (0.0, 0.0)], None])], RINGS)
    assert {r["region_id"]: (r["w"], r["n"]) for r in region_bounds(outlines).collect()} == {"a": (0, 4), "b": (0, 95)}
    assert {r["region_id"]: r["valid"] for r in clean_regions(outlines).collect()} == {"a": True, "b": False}


def test_nan_is_in_no_box(spark):
    rows = spark.createDataFrame([(float("nan"), 1.0), (175.0, 1.0), (0.0, 1.0)], "lon double, lat double")
    assert [r["lon"] for r in rows.filter(in_bbox("lon", "lat", (170, 0, -170, 5))).collect()] == [175.0]


def test_csv_keeps_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" a ", 1), ("b", 2)], "name string, n int")
    sinks.export_csv(rows, f"{tmp_path}/csv")
    assert {r["name"] for r in sinks.read_csv(spark, f"{tmp_path}/csv", rows.schema).collect()} == {" a ", "b"}


def test_second_write_adds_nothing_without_success_markers(spark, data_root, tmp_path):
    points = spark.read.parquet(f"{data_root}/sf0.001/track_points.parquet")
    points = points.withColumn("ts", F.lit(None).cast("timestamp_ntz")).limit(500)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        first = sinks.write_subset(spark, points, f"{tmp_path}/store").count()
        assert first > 0 and sinks.write_subset(spark, points, f"{tmp_path}/store").count() == 0
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_search_needs_a_name_that_parses(spark, data_root):
    catalog = spark.read.parquet(f"{data_root}/sf0.001/granule_catalog.parquet")
    first = catalog.filter("producer_granule_id like 'ATL06_%' and time_end is not null").limit(1)
    month_13 = F.regexp_replace("producer_granule_id", r"_(\d{4})\d{2}", "_$113")
    found = search_granules(first.withColumn("producer_granule_id", month_13), (-180, -90, 180, 90), "2018-01-01", "2030-01-01", "ATL06")
    assert found.count() == 0
