"""Operators on small rows built here, including edge, null, NaN and malformed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from polarframe.operators import points as pts
from polarframe.operators import profiles, regions
from polarframe.sources import files
from polarframe.sources.profiles import PROFILE_SCHEMA, checked_profiles, flatten_profiles

POINT_COLS = "granule_id string, beam string, grp string, seq bigint, lon double, lat double"


def test_box_edges_date_line_and_missing_positions(spark):
    rows = [("g", "gt1l", "a", i, lon, lat) for i, (lon, lat) in enumerate([
        (-55.0, 65.0), (-45.0, 72.0), (-44.9999999, 70.0), (None, None), (179.0, 0.0), (-179.0, 0.0),
        (180.0, 0.0), (0.0, 0.0), (-50.0, 72.0000001)])]
    df = spark.createDataFrame(rows, POINT_COLS)
    box1 = sorted(r.seq for r in pts.filter_bbox(df, [-55, 65, -45, 72]).collect())
    box2 = sorted(r.seq for r in pts.filter_bbox(df, [179, -90, -179, 90]).collect())
    assert box1 == [0, 1] and box2 == [4, 5, 6]


def test_polygon_boundary_and_notch(spark):
    ring = [(-54, 66), (-46, 66), (-46, 72), (-50, 72), (-50, 69), (-54, 69), (-54, 66)]
    pts_in = [(-54.0, 66.0), (-50.0, 70.0), (-47.0, 71.0), (-52.0, 69.0), (-52.0, 67.5)]
    pts_out = [(-52.0, 70.0), (-53.0, 69.0001), (-45.9, 67.0), (None, 67.0)]
    rows = [("g", "b", "a", i, x, y) for i, (x, y) in enumerate(pts_in + pts_out)]
    got = sorted(r.seq for r in pts.filter_polygon(spark.createDataFrame(rows, POINT_COLS), ring).collect())
    assert got == list(range(len(pts_in)))


def test_decimate_counts_from_the_first_row_of_each_beam(spark):
    rows = [("g", "gt1l", "a", 100 + i, "ATL06", None, None, None) for i in range(120)]
    rows += [("g", "gt1r", "a", 7 + i, "ATL03", 1.0, 1.0, float("nan")) for i in range(45)]
    rows += rows[:3]  # repeated rows count once
    df = spark.createDataFrame(rows, POINT_COLS.replace("lon double, lat double", "product string, lon double, lat double, h double"))
    got = sorted((r.beam, r.seq) for r in pts.decimate(df).collect())
    assert got == [("gt1l", 100), ("gt1l", 150), ("gt1l", 200), ("gt1r", 7), ("gt1r", 27), ("gt1r", 47)]


def test_signal_confidence_index_out_of_range_or_null(spark):
    df = spark.createDataFrame(
        [("g", "b", "a", 1, [0, 0, 0, 4, 0]), ("g", "b", "a", 2, [4, 4]), ("g", "b", "a", 3, None),
         ("g", "b", "a", 4, [0, 0, 0, 2, 0])],
        "granule_id string, beam string, grp string, seq bigint, signal_conf array<int>")
    assert [(r.seq, r.conf) for r in pts.filter_signal_photons(df, 3, 3).collect()] == [(1, 4)]


def _outline(rid, part, rings):
    return (rid, part, None if rings is None else [[{"lon": float(x), "lat": float(y)} for x, y in r] for r in rings])


OUTLINE_SCHEMA = "region_id string, part int, rings array<array<struct<lon:double,lat:double>>>"


def test_clean_regions_reasons(spark):
    rows = [
        _outline("open", 0, [[(0, 0), (1, 0), (1, 1), (0, 1)]]),
        _outline("closed", 0, [[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]]),
        _outline("few", 0, [[(0, 0), (1, 0), (1, 1), (0, 0)]]),
        _outline("lat", 0, [[(0, 0), (1, 0), (1, 91), (0, 1)]]),
        _outline("lon", 0, [[(0, 0), (181, 0), (1, 1), (0, 1)]]),
        _outline("none", 0, None),
        _outline("empty", 0, []),
        _outline("dateline", 0, [[(179, 0), (-179, 0), (-179, 1), (179, 1)]]),
        _outline("open", 0, [[(0, 0), (1, 0), (1, 1), (0, 1)]]),
    ]
    got = {r.region_id: (r.n_rings, r.n_vertices, r.was_open, r.crosses_dateline, r.valid, r.reason)
           for r in regions.clean_regions(spark.createDataFrame(rows, OUTLINE_SCHEMA)).collect()}
    assert got == {
        "open": (1, 5, True, False, True, None),
        "closed": (1, 5, False, False, True, None),
        "few": (1, 4, False, False, False, "too few vertices"),
        "lat": (1, 5, True, False, False, "latitude out of range"),
        "lon": (1, 5, True, False, False, "longitude out of range"),
        "none": (0, None, None, None, False, "no rings"),
        "empty": (0, None, None, None, False, "no rings"),
        "dateline": (1, 5, True, True, True, None),
    }


def test_outline_with_hole_and_date_line(spark):
    outer = [(0, 0), (10, 0), (10, 10), (0, 10)]
    hole = [(4, 4), (6, 4), (6, 6), (4, 6)]
    wrap = [(170, -5), (-170, -5), (-170, 5), (170, 5)]
    outlines = spark.createDataFrame([_outline("holed", 0, [outer, hole]), _outline("wrap", 0, [wrap])], OUTLINE_SCHEMA)
    probe = [(1.0, 1.0), (5.0, 5.0), (4.0, 5.0), (10.0, 10.0), (175.0, 0.0), (-175.0, 0.0), (180.0, 0.0),
             (-180.0, 0.0), (160.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame([("g", "b", "a", i, x, y) for i, (x, y) in enumerate(probe)], POINT_COLS)
    got = sorted((r.region_id, r.seq) for r in regions.subset_by_regions(df, outlines).collect())
    assert got == [("holed", 0), ("holed", 2), ("holed", 3), ("holed", 9),
                   ("wrap", 4), ("wrap", 5), ("wrap", 6), ("wrap", 7)]


def test_malformed_profiles_are_set_aside(spark):
    # Ocean profiles made up for the test, several deliberately malformed.
    names = [["pressure", "temperature", "temperature_argoqc"], ["decibar", "degC", ""]]
    good = [["1.0", "2.5"], ["10.0", "None"], ["1", "2"]]
    rows = [
        ("ok_1", "2020-01-01T00:00:00Z", {"type": "Point", "coordinates": [-50.0, 60.0]}, good, names),
        ("ok_1", "2020-01-01T00:00:00Z", {"type": "Point", "coordinates": [-50.0, 60.0]}, good, names),
        ("bad_time", "2020-13-01T00:00:00Z", {"type": "Point", "coordinates": [-50.0, 60.0]}, good, names),
        ("bad_geo", "2020-01-01T00:00:00.5", {"type": "Point", "coordinates": [-50.0]}, good, names),
        ("no_geo", "2020-01-01T00:00:00", None, good, names),
        ("ragged", "2020-01-01T00:00:00", {"type": "Point", "coordinates": [-50.0, 60.0]},
         [["1.0", "2.0"], ["10.0"], ["1", "2"]], names),
        ("names", "2020-01-01T00:00:00", {"type": "Point", "coordinates": [-50.0, 60.0]}, good, [names[0][:2], names[1][:2]]),
    ]
    levels, rejects = flatten_profiles(spark.createDataFrame(rows, PROFILE_SCHEMA))
    got = sorted((r.profile_id, r.level, r.pressure, r.temperature, r.temperature_argoqc, r.salinity) for r in levels.collect())
    assert got == [("ok_1", 0, 1.0, 10.0, 1, None), ("ok_1", 1, 2.5, None, 2, None)]
    assert {r.profile_id for r in rejects.collect()} == {"bad_time", "bad_geo", "no_geo", "ragged", "names"}


def test_manifest_rejects_empty_listing(spark):
    empty = spark.createDataFrame([], "file_path string, order_id string, bytes bigint, modified_at timestamp_ntz, status string")
    with pytest.raises(FileNotFoundError):
        files.file_manifest(empty)


def test_manifest_flags_mixed_orders_and_non_granules(spark):
    # A delivery listing made up for the test.
    t = dt.datetime(2024, 1, 1)
    rows = [("/a/o1/processed_ATL06_20200101000000_00010101_006_01.h5", "o1", 5, t, "complete"),
            ("/a/o1/ATL08_20200101000000_00010101_005_02.h5", "o1", 6, t, None),
            ("/a/o1/README.txt", "o1", 1, t, None),
            ("/a/o2/ATL06_20200101000000_00010101_006_01.h5", "o2", 7, t, "failed")]
    df = spark.createDataFrame(rows, "file_path string, order_id string, bytes bigint, modified_at timestamp_ntz, status string")
    got = {r.file_path.split("/")[-1]: (r.product, r.version, r.error) for r in files.file_manifest(df).collect()}
    assert got == {
        "processed_ATL06_20200101000000_00010101_006_01.h5": ("ATL06", "006", "mixed products"),
        "ATL08_20200101000000_00010101_005_02.h5": ("ATL08", "005", "mixed products"),
        "README.txt": (None, None, "not a granule"),
        "ATL06_20200101000000_00010101_006_01.h5": ("ATL06", "006", None),
    }
    pending = files.pending_granules(
        spark.createDataFrame([("ATL06_20200101000000_00010101_006_01.h5",), ("ATL03_x.h5",)], "granule_id string"), df)
    assert sorted((r.granule_id, r.n_attempts) for r in pending.collect()) == [("ATL03_x.h5", 0)]


def test_selection_defaults_and_unknown_names(spark):
    from polarframe.operators import variables as v

    paths = spark.createDataFrame(
        [("g", p) for p in ["gt1l/land_ice_segments/h_li", "gt1l/land_ice_segments/latitude",
                            "gt1l/land_ice_segments/fit_statistics/n_fit_photons", "gt2l/land_ice_segments/h_li",
                            "orbit_info/rgt", "gt1l/residual_histogram/x_atc_mean"]],
        "granule_id string, path string")
    got = sorted(r.path for r in v.select_variables(paths, beams=["gt1l"], product="ATL06").collect())
    assert got == ["gt1l/land_ice_segments/fit_statistics/n_fit_photons", "gt1l/land_ice_segments/h_li",
                   "gt1l/land_ice_segments/latitude"]
    assert v.default_variables("ATL99") == ["delta_time", "latitude", "longitude"]
    with pytest.raises(ValueError):
        v.select_variables(paths, names=["h_li"], beams=["gt9x"], strict=True)


def test_stacking_frames_with_different_columns(spark):
    a = spark.createDataFrame([("g1", 1.0)], "granule_id string, h_li double")
    b = spark.createDataFrame([("g2", 2)], "granule_id string, n_fit_photons bigint")
    got = sorted(map(tuple, pts.stack_granules([a, b]).collect()), key=repr)
    assert got == [("g1", 1.0, None), ("g2", None, 2)]


def test_polygon_across_the_date_line(spark):
    ring = [(170, -5), (-170, -5), (-170, 5), (170, 5), (170, -5)]
    probe = [(175.0, 0.0), (-175.0, 0.0), (180.0, 0.0), (-180.0, 0.0), (0.0, 0.0), (160.0, 0.0), (-169.0, 0.0)]
    df = spark.createDataFrame([("g", "b", "a", i, x, y) for i, (x, y) in enumerate(probe)], POINT_COLS)
    assert sorted(r.seq for r in pts.filter_polygon(df, ring).collect()) == [0, 1, 2, 3]
    # Without the date-line reading the same ring spans the globe the other way.
    assert sorted(r.seq for r in pts.filter_polygon(df, ring, xdateline=False).collect()) == [4, 5, 6]


def test_surface_is_the_uppermost_level_with_a_temperature(spark):
    schema = POINT_COLS + ", product string, signal_conf array<int>, delta_time double, h double"
    measured = spark.createDataFrame([
        ("ocean", "gt1l", "s", 0, 0.0, 0.0, "ATL12", None, 0.0, 1.0),
        ("ocean", "gt1l", "s", 0, 0.0, 0.0, "ATL12", None, 0.0, 1.0),
        ("ocean", "gt1l", "s", 1, 0.1, 0.0, "ATL12", None, 0.0, 3.0),
        ("ocean", "gt1l", "s", 2, 0.1, 0.0, "ATL12", None, 0.0, float("nan")),
        ("doubtful photon", "gt1l", "s", 0, 0.0, 0.0, "ATL03", [4, 2, 4, 4, 4], 0.0, 5.0),
        ("land ice", "gt1l", "s", 0, 0.0, 0.0, "ATL06", None, 0.0, 5.0),
    ], schema)
    names = [["pressure", "temperature"], ["decibar", "degree_Celsius"]]
    floats = spark.createDataFrame([
        ("f_1", "2018-01-01T00:00:00Z", ("Point", [0.0, 0.0]), [["1", "5", "5", "9"], ["None", "2", "3", "4"]], names),
        ("f_2", "2018-01-01T00:00:00Z", ("Point", [0.0, 0.0]), [["1"], ["None"]], names),
    ], PROFILE_SCHEMA)
    found = profiles.surface_match(measured, checked_profiles(floats)).drop("min_km", "product").collect()
    assert sorted(map(tuple, found)) == [("f_1", "ocean", 2, 2.0, 5.0, 2.0), ("f_2", "ocean", 2, 2.0, None, None)]
