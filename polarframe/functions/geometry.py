"""Planar lon/lat geometry as Spark column expressions.

Spark has no polygon predicates, so point-in-ring, segment intersection and
great-circle distance are written as column arithmetic. Literal rings are
unrolled into plain expressions (kept inside whole-stage code generation);
rings held in a column use higher-order functions over the vertex array.

Conventions: boundary points are inside; the interior follows the even-odd
rule, so a hole (a second ring) excludes its inside.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarframe.functions.values import col

EARTH_RADIUS_KM = 6371.0
WEB_MERCATOR_RADIUS_M = 6378137.0


# ---------------------------------------------------------------- boxes


def validate_bbox(bbox: Sequence[float]) -> tuple[float, float, float, float]:
    if len(bbox) != 4:
        raise ValueError("a box is [west, south, east, north]")
    w, s, e, n = (float(v) for v in bbox)
    if not (-90 <= s <= 90 and -90 <= n <= 90):
        raise ValueError("box latitudes must lie in [-90, 90]")
    if not (-180 <= w <= 180 and -180 <= e <= 180):
        raise ValueError("box longitudes must lie in [-180, 180]")
    if s > n:
        raise ValueError("box south must not exceed north")
    return w, s, e, n


# NaN sorts above every number, so an open upper end would let it in.
LARGEST = sys.float_info.max


def bbox_crosses_dateline(bbox: Sequence[float]) -> bool:
    """A box whose west edge lies east of its east edge wraps the date line."""
    w, _, e, _ = validate_bbox(bbox)
    return w > e


def in_bbox(lon: Column | str, lat: Column | str, bbox: Sequence[float]) -> Column:
    """Inside a [w, s, e, n] box, edges included; null positions are never inside.

    Plain comparisons only (null for null positions, which a filter drops),
    so Parquet scans receive the whole predicate as pushed filters.
    """
    w, s, e, n = validate_bbox(bbox)
    lon, lat = col(lon), col(lat)
    lat_ok = (lat >= s) & (lat <= n)
    lon_ok = ((lon >= w) & (lon <= e)) if w <= e else (((lon >= w) & (lon <= LARGEST)) | (lon <= e))
    return lat_ok & lon_ok


def ring_crosses_dateline(lons: Sequence[float]) -> bool:
    """Consecutive longitudes that jump by more than 270 degrees cross the date line."""
    return any(abs(b - a) > 270 for a, b in zip(lons, lons[1:]))


# ---------------------------------------------------------------- literal rings


def close_ring(ring: Sequence[tuple[float, float]]) -> list[tuple[float, float]]:
    pts = [(float(x), float(y)) for x, y in ring]
    if len(pts) < 4:
        raise ValueError("a ring needs at least 4 vertices before closing")
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return pts


def in_ring(lon: Column | str, lat: Column | str, ring: Sequence[tuple[float, float]]) -> Column:
    """Point in a literal (lon, lat) ring, boundary included, even-odd rule.

    Each edge becomes a few arithmetic terms; no division is used, so points
    exactly on an edge are recognised exactly.
    """
    pts = close_ring(ring)
    px, py = col(lon), col(lat)
    crossings = F.lit(0)
    on_edge = F.lit(False)
    for (x1, y1), (x2, y2) in zip(pts, pts[1:]):
        cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
        if y1 != y2:
            lo, hi = (y1, y2) if y1 < y2 else (y2, y1)
            upward = y1 < y2
            straddles = (py >= lo) & (py < hi)
            hit = straddles & ((cross > 0) if upward else (cross < 0))
            crossings = crossings + F.when(hit, 1).otherwise(0)
        edge = (
            (cross == 0)
            & (px >= min(x1, x2))
            & (px <= max(x1, x2))
            & (py >= min(y1, y2))
            & (py <= max(y1, y2))
        )
        on_edge = on_edge | edge
    inside = on_edge | ((crossings % 2) == 1)
    return F.coalesce(inside, F.lit(False))


def ring_envelope(ring: Sequence[tuple[float, float]]) -> tuple[float, float, float, float]:
    xs = [float(x) for x, _ in ring]
    ys = [float(y) for _, y in ring]
    return min(xs), min(ys), max(xs), max(ys)


# ---------------------------------------------------------------- rings in columns
#
# The SQL below works on ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>> rings and takes
# the point as SQL expressions. It returns the number of edge crossings to the
# right of the point and whether the point lies on an edge.


def sql_ring_crossings(ring: str, px: str, py: str) -> str:
    """SQL: count of half-open edge crossings of a ray to +x (even-odd rule)."""
    return f"""aggregate(
      sequence(1, greatest(size({ring}) - 1, 1)), 0,
      (cnt_, k_) -> cnt_ + CASE
        WHEN size({ring}) < 2 THEN 0
        WHEN {ring}[k_ - 1].y <= {py} AND {py} < {ring}[k_].y
             AND ({ring}[k_].x - {ring}[k_ - 1].x) * ({py} - {ring}[k_ - 1].y)
                 - ({px} - {ring}[k_ - 1].x) * ({ring}[k_].y - {ring}[k_ - 1].y) > 0 THEN 1
        WHEN {ring}[k_].y <= {py} AND {py} < {ring}[k_ - 1].y
             AND ({ring}[k_].x - {ring}[k_ - 1].x) * ({py} - {ring}[k_ - 1].y)
                 - ({px} - {ring}[k_ - 1].x) * ({ring}[k_].y - {ring}[k_ - 1].y) < 0 THEN 1
        ELSE 0 END)"""


def sql_on_ring(ring: str, px: str, py: str) -> str:
    """SQL: true when the point lies on some edge of the ring."""
    return f"""exists(
      sequence(1, greatest(size({ring}) - 1, 1)),
      j_ -> size({ring}) >= 2
        AND ({ring}[j_].x - {ring}[j_ - 1].x) * ({py} - {ring}[j_ - 1].y)
            - ({px} - {ring}[j_ - 1].x) * ({ring}[j_].y - {ring}[j_ - 1].y) = 0
        AND {px} BETWEEN least({ring}[j_ - 1].x, {ring}[j_].x) AND greatest({ring}[j_ - 1].x, {ring}[j_].x)
        AND {py} BETWEEN least({ring}[j_ - 1].y, {ring}[j_].y) AND greatest({ring}[j_ - 1].y, {ring}[j_].y))"""


def sql_in_ring(ring: str, px: str, py: str) -> str:
    """SQL: point inside or on a closed ring held in a column."""
    return f"(({sql_on_ring(ring, px, py)}) OR ({sql_ring_crossings(ring, px, py)}) % 2 = 1)"


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"(({bx}) - ({ax})) * (({cy}) - ({ay})) - (({by}) - ({ay})) * (({cx}) - ({ax}))"


def sql_ring_meets_box(ring: str, w: str, s: str, e: str, n: str) -> str:
    """SQL: a closed ring (as polygon) and a box intersect, touching included.

    True when a ring vertex lies in the box, a box corner lies in or on the
    ring, or a ring edge meets the box. If no edge meets the box the box is
    wholly inside or wholly outside the ring, so one corner decides. An edge
    meets the closed box exactly when their envelopes overlap and the four
    corners are not all strictly on one side of the edge's line (separating
    axes of a segment and a rectangle). The box is given as SQL expressions so
    that it may be a literal or a column.
    """
    vertex_in = f"exists({ring}, p_ -> p_.x BETWEEN {w} AND {e} AND p_.y BETWEEN {s} AND {n})"
    corner_in = sql_in_ring(ring, w, s)
    a = (f"{ring}[i_ - 1].x", f"{ring}[i_ - 1].y")
    b = (f"{ring}[i_].x", f"{ring}[i_].y")
    sides = [_orient(a[0], a[1], b[0], b[1], cx, cy) for cx, cy in ((w, s), (e, s), (e, n), (w, n))]
    overlap = (
        f"least({a[0]}, {b[0]}) <= {e} AND greatest({a[0]}, {b[0]}) >= {w}"
        f" AND least({a[1]}, {b[1]}) <= {n} AND greatest({a[1]}, {b[1]}) >= {s}"
    )
    separated = f"(least({', '.join(sides)}) > 0 OR greatest({', '.join(sides)}) < 0)"
    edge_meets = (
        f"exists(sequence(1, greatest(size({ring}) - 1, 1)),"
        f" i_ -> size({ring}) >= 2 AND {overlap} AND NOT {separated})"
    )
    return f"(({vertex_in}) OR {corner_in} OR ({edge_meets}))"


def sql_ring_literal(ring: Sequence[tuple[float, float]]) -> str:
    """SQL: a literal (lon, lat) ring, closed, in the form of the column rings."""
    points = ", ".join(f"named_struct('x', {x!r}D, 'y', {y!r}D)" for x, y in close_ring(ring))
    return f"array({points})"


def sql_ring_meets_ring(ring: str, other: str) -> str:
    """SQL: two closed rings share a place, touching included.

    Either two edges meet, or one ring lies wholly inside the other and any
    one of its vertices decides. Only one of them may be a lambda variable: the
    optimiser takes conditions that differ by swapped variables for the same.
    """
    a, b = (f"{ring}[i_ - 1]", f"{ring}[i_]")
    c, d = (f"{other}[m_ - 1]", f"{other}[m_]")

    def apart(p: str, q: str, r: str, s: str) -> str:
        """Both ends of r-s lie strictly on one side of the line through p and q."""
        sides = [f"sign({_orient(f'{p}.x', f'{p}.y', f'{q}.x', f'{q}.y', f'{e}.x', f'{e}.y')})" for e in (r, s)]
        return f"{sides[0]} * {sides[1]} > 0"

    overlap = " AND ".join(
        f"least({a}.{v}, {b}.{v}) <= greatest({c}.{v}, {d}.{v}) AND least({c}.{v}, {d}.{v}) <= greatest({a}.{v}, {b}.{v})"
        for v in ("x", "y")
    )
    edges_meet = (
        f"exists(sequence(1, greatest(size({ring}) - 1, 1)), i_ -> size({ring}) >= 2 AND"
        f" exists(sequence(1, size({other}) - 1), m_ -> {overlap} AND NOT {apart(a, b, c, d)} AND NOT {apart(c, d, a, b)}))"
    )
    return (
        f"({edges_meet} OR {sql_in_ring(other, f'{ring}[0].x', f'{ring}[0].y')}"
        f" OR {sql_in_ring(ring, f'{other}[0].x', f'{other}[0].y')})"
    )


# ---------------------------------------------------------------- distances and projections


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    lon1, lat1, lon2, lat2 = (col(c) for c in (lon1, lat1, lon2, lat2))
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def web_mercator_x(lon: Column | str) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(col(lon))


def web_mercator_y(lat: Column | str) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.log(
        F.tan(F.lit(math.pi / 4) + F.radians(col(lat)) / 2)
    )
