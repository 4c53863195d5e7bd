"""Approximate jobs within their stated error, and alignment recovering a known shift."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from polarframe.operators import dem
from polarframe.session import read_table


def test_alignment_recovers_a_known_shift(spark, sf001):
    # Points made up for the test: the model's own cell centres moved by one
    # lattice step east and two north, with heights 3 m above the model.
    cells = read_table(spark, sf001, "dem_cells")
    g = dem.lattice_of(cells)
    z = dem.cell_heights(cells).filter(F.col("dem_z").isNotNull())
    pts = z.select(
        F.lit("G").alias("granule_id"), F.lit("gt1l").alias("beam"), F.lit("land_ice_segments").alias("grp"),
        (F.col("ix") * 100000 + F.col("iy")).alias("seq"), F.lit("ATL06").alias("product"), F.lit(0).alias("quality"),
        (F.lit(g.x0) + (F.col("ix") + 1) * g.dx).alias("lon"), (F.lit(g.y0) + (F.col("iy") + 2) * g.dy).alias("lat"),
        (F.col("dem_z") + 3.0).alias("h"),
    )
    r = dem.align_to_dem(pts, cells).collect()[0]
    assert abs(r.shift_lon + g.dx) < 1e-9 and abs(r.shift_lat + 2 * g.dy) < 1e-9
    assert abs(r.shift_h + 3.0) < 1e-6 and r.rms < 1e-6 and r.on_edge


def test_noisy_track_at_its_place_is_not_moved(spark, sf001):
    # Points made up for the test: part of the model's cells, with errors of some decimetres.
    cells = read_table(spark, sf001, "dem_cells")
    g = dem.lattice_of(cells)
    z = dem.cell_heights(cells).filter("dem_z is not null and ix between 20 and 60 and (iy = ix or iy = ix + 1)")
    error = F.pmod(F.hash("ix", "iy"), F.lit(100)) / 200.0 - 0.25
    pts = z.select(
        F.lit("G").alias("granule_id"), F.lit("gt1l").alias("beam"), F.lit("land_ice_segments").alias("grp"),
        (F.col("ix") * 100000 + F.col("iy")).alias("seq"), F.lit("ATL06").alias("product"), F.lit(0).alias("quality"),
        (F.lit(g.x0) + F.col("ix") * g.dx).alias("lon"), (F.lit(g.y0) + F.col("iy") * g.dy).alias("lat"),
        (F.col("dem_z") + error).alias("h"),
    )
    r = dem.align_to_dem(pts, cells).collect()[0]
    assert (r.shift_lon, r.shift_lat, r.on_edge) == (0, 0, False) and abs(r.shift_h) < 0.25


def test_shift_below_one_cell_is_recovered(spark, sf001):
    # Points made up for the test: heights between the model's cells with errors of some decimetres,
    # then moved 0.4 cells west and 0.3 cells north of their true place and lowered by 2 m.
    cells = read_table(spark, sf001, "dem_cells")
    g = dem.lattice_of(cells)
    z = dem.cell_heights(cells).filter("dem_z is not null")
    corner = lambda a, b: z.select((F.col("ix") - a).alias("ix"), (F.col("iy") - b).alias("iy"), F.col("dem_z").alias(f"z{a}{b}"))
    square = z.join(corner(1, 0), ["ix", "iy"]).join(corner(0, 1), ["ix", "iy"]).join(corner(1, 1), ["ix", "iy"])
    u, v = (F.pmod(F.hash("ix", "iy", F.lit(k)), F.lit(1000)) / 1000.0 for k in (1, 2))
    error = F.pmod(F.hash("iy", "ix"), F.lit(100)) / 200.0 - 0.25
    height = (1 - u) * (1 - v) * F.col("dem_z") + u * (1 - v) * F.col("z10") + (1 - u) * v * F.col("z01") + u * v * F.col("z11")
    pts = square.select(
        F.lit("G").alias("granule_id"), F.lit("gt1l").alias("beam"), F.lit("land_ice_segments").alias("grp"),
        (F.col("ix") * 100000 + F.col("iy")).alias("seq"), F.lit("ATL06").alias("product"), F.lit(0).alias("quality"),
        (F.lit(g.x0) + (F.col("ix") + u - 0.4) * g.dx).alias("lon"), (F.lit(g.y0) + (F.col("iy") + v + 0.3) * g.dy).alias("lat"),
        (height + error - 2.0).alias("h"),
    )
    r = dem.align_to_dem(pts, cells).collect()[0]
    assert abs(r.shift_lon / g.dx - 0.4) < 0.1 and abs(r.shift_lat / g.dy + 0.3) < 0.1
    assert abs(r.shift_h - 2.0) < 0.5 and not r.on_edge
