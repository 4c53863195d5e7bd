"""Literal cases of the documented behaviour: names, spots, boxes, rings, dates and sizes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from polarframe.functions.geometry import (
    bbox_crosses_dateline,
    in_bbox,
    in_ring,
    ring_crosses_dateline,
)
from polarframe.functions.names import orbit_name_pattern, parse_granule_name, wildcard_regex
from polarframe.operators import catalog as cat
from polarframe.operators import points as pts
from polarframe.operators.profiles import parse_pressure_range, select_profile_levels
from polarframe.sources.catalog import CATALOG_SCHEMA


def _record(name, size, updated="2020-01-01T00:00:00Z", rid="G1"):
    """A minimal catalog record made up for the test."""
    return Row(producer_granule_id=name, id=rid, updated=updated, granule_size=size, time_start=updated)


def test_granule_summary_of_two_sizes(spark):
    df = spark.createDataFrame(
        [_record("ATL06_20190525202604_08790310_006_01.h5", "50.3300800323", rid="G1"),
         _record("ATL06_20190526202604_08800310_006_01.h5", "42.656709671", rid="G2")]
    )
    r = cat.granule_summary(df).collect()[0]
    assert r.n_granules == 2 and r.n_sized == 2
    assert r.mean_mb == pytest.approx(46.49339485165)
    assert r.total_mb == pytest.approx(92.9867897033)


@pytest.mark.parametrize(
    "name, rgt, cycle, day",
    [
        ("ATL06_20190525202604_08790310_006_01.h5", 879, 3, dt.date(2019, 5, 25)),
        ("ATL10-02_20190731045538_05060401_006_01.h5", 506, 4, dt.date(2019, 7, 31)),
    ],
)
def test_name_fields(spark, name, rgt, cycle, day):
    f = parse_granule_name("n")
    r = spark.createDataFrame([(name,)], ["n"]).select(*[f[k].alias(k) for k in f]).collect()[0]
    assert (r.rgt, r.cycle, r.start_time.date()) == (rgt, cycle, day)


def test_unparsable_names_keep_rows_with_nulls(spark):
    names = ["ATL06_20190230202604_08790310_006_01.h5", "README.txt", "processed_ATL03_20200101000060_00010101_006_01.h5"]
    f = parse_granule_name("n")
    rows = spark.createDataFrame([(n,) for n in names], ["n"]).select("n", f["product"].alias("p")).collect()
    assert [r.p for r in rows] == [None, None, None]


def test_processed_prefix_is_accepted(spark):
    f = parse_granule_name("n")
    r = spark.createDataFrame([("processed_ATL08_20200101000059_00010101_006_01.h5",)], ["n"]).select(
        f["product"].alias("p"), f["hemisphere"].alias("h")).collect()[0]
    assert (r.p, r.h) == ("ATL08", None)


def test_latest_cycles_compares_numbers_not_ranks(spark):
    names = [f"ATL06_2019010100000{i}_0001{c:02d}01_006_01.h5" for c in (4, 7, 8) for i in (1, 2)]
    df = spark.createDataFrame([(n, "x", "2020-01-01T00:00:00Z") for n in names], ["producer_granule_id", "id", "updated"])
    kept = {n: sorted(r.cycle for r in cat.latest_cycles(df, n=n).collect()) for n in (1, 2, 3)}
    assert kept == {1: [8, 8], 2: [7, 7, 8, 8], 3: [7, 7, 8, 8]}


@pytest.mark.parametrize(
    "orient, spots", [(1, [6, 5, 4, 3, 2, 1]), (0, [1, 2, 3, 4, 5, 6]), (2, [None] * 6)]
)
def test_spots_by_orientation(spark, orient, spots):
    beams = ["gt1l", "gt1r", "gt2l", "gt2r", "gt3l", "gt3r"]
    df = spark.createDataFrame([(b, orient) for b in beams], ["beam", "sc_orient"])
    got = {r.beam: r.spot for r in pts.label_beams(df).collect()}
    assert [got[b] for b in beams] == spots


def test_profile_and_pair_tracks_have_no_spot(spark):
    df = spark.createDataFrame([("profile_2", 0), ("pt3", 1)], ["beam", "sc_orient"])
    got = {r.beam: (r.track_kind, r.pair, r.side, r.spot) for r in pts.label_beams(df).collect()}
    assert got == {"profile_2": ("profile", 2, None, None), "pt3": ("pt", 3, None, None)}


def test_orbit_name_patterns():
    assert orbit_name_pattern("ATL06", 2, 1387) == "ATL06_??????????????_138702??_*"
    assert orbit_name_pattern("ATL11", None, 1387) == "ATL11_1387??_*"
    assert wildcard_regex("ATL0?_*") == "^ATL0._.*$"


@pytest.mark.parametrize(
    "bbox, crosses",
    [([-55.5, 66.2, -64.2, 72.5], True), ([1, -71, -1, -70], True),
     ([-64.2, 66.2, 55.5, 72.5], False), ([-1, -71, 1, -70], False)],
)
def test_box_date_line(bbox, crosses):
    assert bbox_crosses_dateline(bbox) is crosses


def test_ring_date_line():
    lons = [160, 160, -170, -128, -128, 160]
    assert ring_crosses_dateline(lons)
    assert not ring_crosses_dateline([-49.149, -48.949, -48.949, -49.149, -49.149])


def test_box_and_its_ring_select_the_same_points(spark):
    w, s, e, n = -49.149, 69.186, -48.949, 69.238
    ring = [(w, s), (e, s), (e, n), (w, n), (w, s)]
    grid = [(w + i * (e - w) / 8, s + j * (n - s) / 8) for i in range(-2, 11) for j in range(-2, 11)]
    df = spark.createDataFrame(grid, ["lon", "lat"])
    a = df.filter(in_bbox("lon", "lat", [w, s, e, n])).count()
    b = df.filter(in_ring("lon", "lat", ring)).count()
    assert a == b == 81


def test_day_of_year_and_default_times():
    assert pts.parse_date_text("2020-40") == dt.date(2020, 2, 9)
    assert pts._range_bounds("2016-01-01", "2020-01-01") == ("2016-01-01 00:00:00", "2020-01-01 23:59:59")


def test_last_half_second_is_outside_default_range(spark):
    # 2020-12-31 23:59:59.5 in mission seconds is outside; 23:59:59 is inside.
    edge = (dt.datetime(2020, 12, 31, 23, 59, 59) - dt.datetime(2018, 1, 1)).total_seconds()
    df = spark.createDataFrame([(edge,), (edge + 0.5,)], ["delta_time"])
    got = pts.filter_time(df, "2020-01-01", "2020-12-31").collect()
    assert [r.delta_time for r in got] == [edge]


def test_iso_time_drops_zone(spark):
    from polarframe.functions.values import parse_iso_time

    r = spark.createDataFrame([("2019-01-11T05:26:31.323722Z",)], ["t"]).select(parse_iso_time("t").alias("t")).first()
    assert r.t == dt.datetime(2019, 1, 11, 5, 26, 31, 323722)


def test_pressure_range_is_inclusive(spark):
    assert parse_pressure_range("0.2,180") == (0.2, 180.0)
    rows = [("p", i, 0.0, 0.0, dt.datetime(2020, 1, 1), pr, 1.0, 1, None, None) for i, pr in enumerate([0.1, 0.2, 180.0, 180.1])]
    cols = ["profile_id", "level", "lat", "lon", "date", "pressure", "temperature", "temperature_argoqc", "doxy", "doxy_argoqc"]
    df = spark.createDataFrame(rows, "profile_id string, level int, lat double, lon double, date timestamp_ntz, "
                                     "pressure double, temperature double, temperature_argoqc int, doxy double, doxy_argoqc int")
    got = sorted(r.pressure for r in select_profile_levels(df, ["temperature", "doxy"], "0.2,180").collect())
    assert got == [0.2, 180.0]
    assert df.columns == cols


def test_two_measures_bring_both_quality_columns(spark, sf0001):
    from polarframe.operators.profiles import profile_rows
    from polarframe.sources.profiles import read_profiles

    levels = profile_rows(read_profiles(spark, f"{sf0001}/float_profiles.parquet"))
    out = select_profile_levels(levels, ["down_irradiance412", "doxy"])
    assert out.columns == ["profile_id", "level", "lat", "lon", "date", "pressure",
                           "down_irradiance412", "down_irradiance412_argoqc", "doxy", "doxy_argoqc"]


def test_search_uses_latest_record_and_metadata_window(spark):
    # Catalog records made up for the test: two updates of one granule and an older release.
    ring = "66.0 -50.0 66.0 -49.0 67.0 -49.0 67.0 -50.0 66.0 -50.0"
    base = dict(title=None, dataset_id=None, data_center=None, collection_concept_id="C1", coordinate_system=None,
                original_format=None, browse_flag=None, online_access_flag=None, orbit=None,
                orbit_calculated_spatial_domains=None, links=[])
    recs = [
        dict(base, producer_granule_id="ATL06_20200101000000_00010101_006_01.h5", id="G1", time_start="2020-01-01T00:00:00Z",
             time_end=None, updated="2020-01-02T00:00:00Z", granule_size="1", polygons=[[ring]]),
        dict(base, producer_granule_id="ATL06_20200101000000_00010101_006_01.h5", id="G2", time_start="2020-01-01T00:00:00Z",
             time_end="2020-01-01T00:05:00.5Z", updated="2020-01-03T00:00:00Z", granule_size="2", polygons=[[ring]]),
        dict(base, producer_granule_id="ATL06_20200101000000_00020101_005_01.h5", id="G3", time_start="2020-01-01T00:00:00Z",
             time_end=None, updated="2020-01-02T00:00:00Z", granule_size="1", polygons=[[ring]]),
    ]
    df = spark.createDataFrame(recs, CATALOG_SCHEMA)
    hits = cat.search_granules(df, [-55, 65, -45, 72], "2019-01-01 00:00:00", "2023-12-31 23:59:59",
                               product="ATL06", release="006").collect()
    assert [(h.granule_id, h.time_end) for h in hits] == [
        ("ATL06_20200101000000_00010101_006_01.h5", dt.datetime(2020, 1, 1, 0, 5, 0, 500000))]
    # A box inside the footprint touches it though no vertex lies in the box.
    inner = cat.search_granules(df, [-49.6, 66.4, -49.4, 66.6], "2020-01-01", "2020-01-01", product="ATL06").count()
    assert inner == 2


def test_repeat_track_search_ignores_time_and_cycles(spark):
    # A repeat-track catalog record made up for the test.
    ring = "66.0 -50.0 66.0 -49.0 67.0 -49.0 67.0 -50.0 66.0 -50.0"
    base = dict(title=None, dataset_id=None, data_center=None, collection_concept_id="C1", coordinate_system=None,
                original_format=None, browse_flag=None, online_access_flag=None, orbit=None,
                orbit_calculated_spatial_domains=None, links=[], granule_size="1", polygons=[[ring]])
    recs = [dict(base, producer_granule_id="ATL11_087903_0322_006_01.h5", id="G1", time_start="2018-10-14T00:00:00Z",
                 time_end="2018-10-14T00:00:00Z", updated="2024-01-01T00:00:00Z")]
    df = spark.createDataFrame(recs, CATALOG_SCHEMA)
    hits = cat.search_granules(df, [-55, 65, -45, 72], "2021-01-01", "2021-12-31", product="ATL11",
                               release="006", cycles=[9], tracks=[879]).collect()
    assert [h.granule_id for h in hits] == ["ATL11_087903_0322_006_01.h5"]
