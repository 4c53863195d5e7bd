"""Search, clip and store: measurements of matched granules inside an area and time range.

The matched granules (a catalog search result) are joined to the
measurements as a left-semi join. The search result comes out of an
aggregation, so adaptive execution knows its exact size before planning the
join: it is broadcast when it is under the broadcast threshold and joined by
shuffle otherwise. Box and time filters are plain comparisons, so the Parquet
scan receives them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.values import MEASUREMENT_KEY, fill_as_null, is_number, mission_time
from polarframe.operators.points import in_bbox, mission_seconds_range, time_range
from polarframe.operators.regions import subset_by_regions

KEY = list(MEASUREMENT_KEY)
PARTS = 64
SUBSET_COLUMNS = ("granule_id", "beam", "grp", "seq", "rgt", "cycle", "ts", "lon", "lat", "h")


def in_clip(bbox: Sequence[float], start, end) -> F.Column:
    """Row-level clip rule: a position and a time, inside the box and the time range."""
    lo, hi = time_range(start, end)
    return (
        is_number("lon") & is_number("lat") & is_number("delta_time")
        & in_bbox("lon", "lat", bbox) & mission_seconds_range(start, end)
        & mission_time("delta_time").between(lo, hi)
    )


def clip_measurements(points: DataFrame, hits: DataFrame, bbox: Sequence[float], start, end) -> DataFrame:
    """Distinct measurements of the hit granules inside the box and the time range.

    Adds ``ts`` (mission time, rounded to the microsecond) and turns NaN and
    fill heights into null.
    """
    return hit_measurements(points.filter(in_clip(bbox, start, end)), hits)


def hit_measurements(points: DataFrame, hits: DataFrame) -> DataFrame:
    """All distinct measurements of the hit granules, with ``ts`` (null without a time) and clean heights."""
    # Each hit is repeated for every part, so that a shuffle join splits even the largest granule.
    ids = hits.select("granule_id").distinct().select("granule_id", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part"))
    p = points.withColumn("_part", F.pmod("seq", F.lit(PARTS)).cast("int"))
    p = p.join(ids, ["granule_id", "_part"], "left_semi")
    p = p.withColumns({"ts": F.when(is_number("delta_time"), mission_time("delta_time")), "h": fill_as_null("h")})
    return p.dropDuplicates([*KEY, "_part"]).drop("_part")


def subset_granules(points: DataFrame, hits: DataFrame, bbox, start, end) -> DataFrame:
    return clip_measurements(points, hits, bbox, start, end).select(*SUBSET_COLUMNS)


def empty_granules(points: DataFrame, hits: DataFrame, bbox: Sequence[float], start, end) -> DataFrame:
    """Hits with no clipped measurement; ``has_rows`` tells whether they had any rows at all.

    One aggregate over the measurements (combined map-side to a row per
    granule and task) records per granule whether any row survives the clip;
    the hits are then joined to it once.
    """
    per_granule = points.groupBy("granule_id").agg(
        F.max(F.when(in_clip(bbox, start, end), 1).otherwise(0)).alias("_clipped")
    )
    h = hits.select("granule_id").distinct()
    out = h.join(per_granule, "granule_id", "left")
    return out.filter(F.coalesce(F.col("_clipped"), F.lit(0)) == 0).select(
        "granule_id", F.col("_clipped").isNotNull().alias("has_rows")
    )


def clip_to_outlines(points: DataFrame, hits: DataFrame, outlines: DataFrame, start, end) -> DataFrame:
    """Distinct measurements of the hits ``(region_id, granule_id)`` inside their outline and the time range.

    A measurement inside several outlines gives a row for each.
    """
    lo, hi = time_range(start, end)
    timed = points.filter(mission_seconds_range(start, end) & mission_time("delta_time").between(lo, hi))
    inside = subset_by_regions(hit_measurements(timed, hits), outlines, key=(*SUBSET_COLUMNS, "product"))
    return inside.join(hits.select("region_id", "granule_id"), ["region_id", "granule_id"], "left_semi")


def granule_report(written: DataFrame, *by: str) -> DataFrame:
    """Rows written per granule, and per further columns, with the first and last measurement time."""
    return written.groupBy(*by, "granule_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_time"), F.max("ts").alias("last_time")
    )


__all__ = ["clip_measurements", "clip_to_outlines", "empty_granules", "granule_report", "hit_measurements", "subset_granules"]
