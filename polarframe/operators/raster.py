"""Gridding, binning and distribution statistics of heights.

Raster cells are plain integer keys (``floor(lon / size)``), so every raster
is one hash aggregation with map-side partial sums; the shuffled data is one
partial row per cell and task, not the measurements.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarframe.functions.values import MEASUREMENT_KEY, is_number, is_valid_height
from polarframe.operators.points import distinct_measurements, filter_bbox, filter_time, label_beams
from polarframe.operators.quantiles import exact_percentiles

KEY = list(MEASUREMENT_KEY)


def usable_measurements(points: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct measurements with a position and a valid height."""
    cols = list(dict.fromkeys([*KEY, "product", "cycle", "lon", "lat", "h", *extra]))
    p = points.select(*cols).filter(is_number("lon") & is_number("lat") & is_valid_height("h"))
    return distinct_measurements(p)


def rasterize_elevation(points: DataFrame, by: Sequence[str] = ("product", "cycle"),
                        cell_size: float = 0.5, x: str = "lon", y: str = "lat", h: str = "h") -> DataFrame:
    """Mean height and count per map cell (``floor(x / size)``, ``floor(y / size)``) and ``by`` keys."""
    cells = points.select(
        *by,
        F.floor(F.col(x) / F.lit(cell_size)).alias("cx"),
        F.floor(F.col(y) / F.lit(cell_size)).alias("cy"),
        F.col(h).alias("_h"),
    )
    return cells.groupBy(*by, "cx", "cy").agg(F.avg("_h").alias("mean_h"), F.count(F.lit(1)).alias("n"))


def track_profile(points: DataFrame, lat_step: float = 0.1, h_step: float = 50.0) -> DataFrame:
    """Mean height per latitude band and height band of each reference ground track."""
    b = points.select(
        "rgt",
        F.floor(F.col("lat") / F.lit(lat_step)).alias("lat_bin"),
        F.floor(F.col("h") / F.lit(h_step)).alias("h_bin"),
        "h",
    )
    return b.groupBy("rgt", "lat_bin", "h_bin").agg(F.avg("h").alias("mean_h"), F.count(F.lit(1)).alias("n"))


def spot_cell_heights(points: DataFrame, bbox: Sequence[float], start, end, product: str = "ATL06",
                      cells_per_degree: int = 2) -> DataFrame:
    """Mean height per cycle, laser spot and cell inside a box and date range.

    Box, time and product filters come first so the scan prunes rows before
    the de-duplicating aggregate.
    """
    p = points.filter(F.col("product") == product)
    p = filter_bbox(p, bbox)
    p = filter_time(p, start, end)
    p = p.filter(is_valid_height("h"))
    p = distinct_measurements(p.select(*KEY, "cycle", "sc_orient", "lon", "lat", "h"))
    p = label_beams(p).filter(F.col("spot").isNotNull())
    cells = p.select(
        "cycle",
        "spot",
        F.floor(F.col("lon") * cells_per_degree).alias("cx"),
        F.floor(F.col("lat") * cells_per_degree).alias("cy"),
        "h",
    )
    return cells.groupBy("cycle", "spot", "cx", "cy").agg(
        F.avg("h").alias("mean_h"), F.count(F.lit(1)).alias("n")
    )


def elevation_change_by_cycle(cell_means: DataFrame) -> DataFrame:
    """Change of mean height between consecutive observed cycles of each cell.

    Takes per (cx, cy, cycle) means and counts; the window runs over one row
    per cycle of a cell, so its partitions are small.
    """
    w = Window.partitionBy("cx", "cy").orderBy("cycle")
    nxt = cell_means.select(
        "cx",
        "cy",
        F.col("cycle").alias("cycle_from"),
        F.lead("cycle").over(w).alias("cycle_to"),
        (F.lead("mean_h").over(w) - F.col("mean_h")).alias("dh"),
        F.col("n").alias("n_from"),
        F.lead("n").over(w).alias("n_to"),
    )
    return nxt.filter(F.col("cycle_to").isNotNull())


def approx_percentiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float],
                       names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable sketch (rank error at most n / accuracy), plus exact n.

    Each task keeps a bounded summary per group, so memory does not grow
    with the group size.
    """
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def percentile_range(points: DataFrame, by: Sequence[str] = ("product",), low: float = 0.02,
                     high: float = 0.98, approximate: bool = False, accuracy: int = 10000,
                     distinct: bool = True) -> DataFrame:
    """Low and high height percentiles (default 2nd and 98th) per group over valid heights.

    ``distinct=False`` takes rows that are already one per measurement.
    """
    d = points.select(*(KEY if distinct else []), *by, "h").filter(is_valid_height("h"))
    if distinct:
        d = distinct_measurements(d)
    if approximate:
        return approx_percentiles(d, by, "h", [low, high], ["p02", "p98"], accuracy)
    return exact_percentiles(d, by, "h", [low, high], ["p02", "p98"])


def approx_distinct_granules(points: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct granules (HyperLogLog++) and exact row count per product and cycle."""
    return points.groupBy("product", "cycle").agg(
        F.approx_count_distinct("granule_id", rsd=rsd).cast("double").alias("n_granules"),
        F.count(F.lit(1)).alias("n_rows"),
    )
