"""Laws the operators must keep: idempotent merges and upserts, reruns, round trips, covers."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from polarframe.operators import regions
from polarframe.operators.profiles import merge_levels, profile_rows
from polarframe.operators.ranking import positions
from polarframe.session import read_table
from polarframe.sources import sinks
from polarframe.sources.catalog import CATALOG_SCHEMA, GRANULE_COLUMNS, ingest_granule_catalog, upsert_granules
from polarframe.sources.profiles import PROFILE_SCHEMA


def _plain(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_merging_a_duplicate_free_table_with_itself_changes_nothing(spark, sf001):
    saved = read_table(spark, sf001, "saved_levels").distinct()
    assert rows(merge_levels(saved, saved).select(*saved.columns)) == rows(saved)


def test_merge_keeps_rows_that_differ_in_a_shared_column(spark):
    a = spark.createDataFrame([("p", 1.0, None, 10.0)], "profile_id string, pressure double, lat double, temperature double")
    b = spark.createDataFrame([("p", 1.0, None, 35.0), ("p", 2.0, None, 34.0)],
                              "profile_id string, pressure double, lat double, salinity double")
    got = rows(merge_levels(a, b))
    assert got == sorted([("p", 1.0, None, 10.0, 35.0), ("p", 2.0, None, None, 34.0)], key=repr)


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    records = read_table(spark, sf001, "granule_catalog", CATALOG_SCHEMA)
    early = records.filter(F.col("updated") < "2023")
    stored, _ = ingest_granule_catalog(early)
    batch, _ = ingest_granule_catalog(records)
    once = upsert_granules(stored, batch)
    twice = upsert_granules(once, batch)
    shuffled, _ = ingest_granule_catalog(records.orderBy(F.rand(7)))
    full, _ = ingest_granule_catalog(records)
    assert rows(once) == rows(twice) == rows(upsert_granules(stored, shuffled)) == rows(full.select(*GRANULE_COLUMNS))


def test_store_rerun_writes_nothing_and_overwrite_rewrites(spark, sf0001):
    pts = read_table(spark, sf0001, "track_points")
    target = tempfile.mkdtemp(prefix="store-", dir="/tmp") + "/t"
    first = rows(sinks.write_subset(spark, pts, target))
    assert first and sinks.write_subset(spark, pts, target).count() == 0
    assert rows(sinks.write_subset(spark, pts, target, overwrite=True)) == first
    back = sinks.read_measurements(spark, target, pts.columns)
    assert rows(back) == rows(pts.dropDuplicates(["granule_id", "beam", "grp", "seq"]).select(*pts.columns))


def test_csv_round_trip_is_exact(spark, sf0001):
    levels = profile_rows(read_table(spark, sf0001, "float_profiles", PROFILE_SCHEMA)).select(
        "profile_id", "lat", "lon", "date", "pressure", "temperature", "temperature_argoqc")
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/levels"
    sinks.export_csv(levels, out)
    with open(next(__import__("glob").iglob(out + "/part-*.csv"))) as fh:
        assert fh.readline().strip() == "profile_id,lat,lon,date,pressure,temperature,temperature_argoqc"
    assert rows(sinks.read_csv(spark, out, levels.schema)) == rows(levels)


def test_tiles_cover_their_envelope_without_overlap(spark, sf001):
    bounds = regions.region_bounds(read_table(spark, sf001, "outlines")).filter("s >= -90 AND n <= 90")
    tiles = regions.tile_regions(bounds)
    area = tiles.groupBy("region_id").agg(
        F.sum((F.col("east") - F.col("west")) * (F.col("north") - F.col("south"))).alias("a"),
        F.max(F.col("east") - F.col("west")).alias("mx"), F.max(F.col("north") - F.col("south")).alias("my"))
    for r in bounds.join(area, "region_id").collect():
        assert abs(r.a - (r.e - r.w) * (r.n - r.s)) < 1e-6 * max(1.0, r.a)
        assert r.mx <= 5 and r.my <= 5


def test_block_positions_equal_row_number(spark, sf001):
    pts = read_table(spark, sf001, "track_points").select("granule_id", "beam", "grp", "seq").distinct()
    w = Window.partitionBy("granule_id", "grp").orderBy("beam", "seq")
    want = pts.withColumn("pos", F.row_number().over(w) - 1)
    got = positions(pts, ["granule_id", "grp"], ["beam", "seq"], out="pos", block=7)
    assert rows(got.select(*want.columns)) == rows(want)
