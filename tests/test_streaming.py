"""Streaming jobs survive stops and restarts and end equal to their batch counterparts.

Arriving files are made up for the test by splitting a stored table into
several Parquet files that are added to the source folder in steps; one file
is added twice under another name to repeat rows across batches.
"""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from polarframe.operators import raster
from polarframe.session import read_table
from polarframe.sources.profiles import PROFILE_SCHEMA, flatten_profiles
from polarframe.streaming import jobs as sj


def _plain(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def rows(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def split_files(df, n, work):
    staged = f"{work}/staged"
    df.repartition(n).write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def arrive(files, src, names=None):
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, f"{src}/{names[i] if names else os.path.basename(f)}")


def test_stream_raster_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    pts = read_table(spark, sf001, "track_points")
    files = split_files(pts, 4, work)
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    arrive(files[:1], src)
    sj.stream_track_raster(spark, src, out, ck, files_per_batch=1)
    arrive(files[1:] + files[:1], src, [os.path.basename(f) for f in files[1:]] + ["again.parquet"])
    sj.stream_track_raster(spark, src, out, ck, files_per_batch=1)
    want = raster.rasterize_elevation(raster.usable_measurements(pts))
    got = sj.read_raster(spark, out)
    g = {r[:4]: (r.mean_h, r.n) for r in got.collect()}
    w = {r[:4]: (r.mean_h, r.n) for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k][1] == w[k][1] and abs(g[k][0] - w[k][0]) <= 1e-9 * max(1.0, abs(w[k][0]))


def test_stream_profile_ingest_restart_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    raw = read_table(spark, sf001, "float_profiles", PROFILE_SCHEMA)
    files = split_files(raw, 3, work)
    src, out, ck = f"{work}/in", f"{work}/out", f"{work}/ck"
    arrive(files[:1], src)
    sj.stream_profile_ingest(spark, src, out, ck, files_per_batch=1)
    arrive(files[1:] + files[:1], src, [os.path.basename(f) for f in files[1:]] + ["again.parquet"])
    sj.stream_profile_ingest(spark, src, out, ck, files_per_batch=1)
    levels, rejects = flatten_profiles(raw)
    assert rows(sj.read_profile_levels(spark, out)) == rows(levels)
    assert rows(sj.read_profile_rejects(spark, out)) == rows(rejects)
