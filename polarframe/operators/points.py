"""Operators over measurement rows (``track_points``-shaped frames).

A measurement is ``(granule_id, beam, grp, seq)``; verbatim repeats of a
delivered row count once. De-duplication is a hash aggregate on that key,
which spreads even the largest granule evenly (``seq`` varies inside it).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.geometry import (
    LARGEST,
    in_bbox,
    in_ring,
    ring_crosses_dateline,
    ring_envelope,
    web_mercator_x,
    web_mercator_y,
)
from polarframe.functions.values import (
    MEASUREMENT_KEY,
    fill_as_null,
    is_number,
    is_valid_height,
    mission_time,
    nan_as_null,
    parse_iso_time,
)
from polarframe.operators.ranking import positions
from polarframe.sources.catalog import latest_records

KEY = list(MEASUREMENT_KEY)


def distinct_measurements(points: DataFrame) -> DataFrame:
    """Each measurement once (rows equal on the key are copies)."""
    return points.dropDuplicates(KEY)


def ingest_track_points(points: DataFrame, key: Sequence[str] = MEASUREMENT_KEY) -> DataFrame:
    """Clean delivered rows: one per measurement, fill and NaN as null, with a UTC time.

    ``key`` may add columns that are equal within a measurement (product,
    cycle) so the de-duplication can reuse an existing partitioning on them.
    """
    d = points.dropDuplicates(list(key))
    return d.select(
        "granule_id",
        "product",
        "rgt",
        "cycle",
        "sc_orient",
        "beam",
        "grp",
        "seq",
        nan_as_null("delta_time").alias("delta_time"),
        mission_time("delta_time").alias("ts"),
        nan_as_null("lon").alias("lon"),
        nan_as_null("lat").alias("lat"),
        fill_as_null("h").alias("h"),
        "quality",
        "signal_conf",
    )


# ---------------------------------------------------------------- filters


def filter_bbox(points: DataFrame, bbox: Sequence[float], lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Rows inside a [w, s, e, n] box (edges in; w > e wraps the date line).

    A plain comparison, so Parquet scans receive it as pushed filters.
    """
    return points.filter(in_bbox(lon, lat, bbox))


def filter_polygon(
    points: DataFrame, ring: Sequence[tuple[float, float]], lon: str = "lon", lat: str = "lat",
    xdateline: bool | None = None,
) -> DataFrame:
    """Rows inside a (lon, lat) ring or on its boundary (planar, even-odd).

    A ring whose consecutive longitudes jump by more than 270 degrees crosses
    the date line (``xdateline`` overrides the detection): its longitudes
    <= 0 and the points' get +360 before the test. The ring's envelope is
    applied first as a plain range filter (pushed to the scan); the exact
    test is unrolled per edge.
    """
    crosses = ring_crosses_dateline([x for x, _ in ring]) if xdateline is None else xdateline
    if crosses:
        shifted = [(x + 360 if x <= 0 else x, y) for x, y in ring]
        _, s, _, n = ring_envelope(shifted)
        px = F.when(F.col(lon) <= 0, F.col(lon) + 360).otherwise(F.col(lon))
        p = points.filter((F.col(lat) >= s) & (F.col(lat) <= n) & (F.col(lon) <= LARGEST)).withColumn("_px", px)
        return p.filter(in_ring("_px", lat, shifted)).drop("_px")
    w, s, e, n = ring_envelope(ring)
    env = (F.col(lon) >= w) & (F.col(lon) <= e) & (F.col(lat) >= s) & (F.col(lat) <= n)
    return points.filter(env).filter(in_ring(lon, lat, ring))


def parse_date_text(text: str) -> date:
    """A date given as ``YYYY-MM-DD`` or as year and day of year ``YYYY-DOY`` (padding optional)."""
    parts = text.strip().split("-")
    if len(parts) == 3:
        return date(int(parts[0]), int(parts[1]), int(parts[2]))
    if len(parts) == 2:
        year, doy = int(parts[0]), int(parts[1])
        first = date(year, 1, 1)
        last = date(year, 12, 31)
        if not 1 <= doy <= (last - first).days + 1:
            raise ValueError(f"day of year out of range in {text!r}")
        return date.fromordinal(first.toordinal() + doy - 1)
    raise ValueError(f"not a date: {text!r}")


def _range_bounds(
    start: date | datetime | str,
    end: date | datetime | str,
    start_time: str | time = "00:00:00",
    end_time: str | time = "23:59:59",
) -> tuple[str, str]:
    """Inclusive range; dates get the default start and end times of day.

    Datetimes (and text with a time of day) keep their own time and ignore
    the separate time arguments.
    """

    def one(v, t):
        if isinstance(v, datetime):
            return v.strftime("%Y-%m-%d %H:%M:%S.%f")
        if isinstance(v, date):
            return f"{v.isoformat()} {t}"
        v = str(v).strip()
        if "T" in v or " " in v:
            return v.replace("T", " ").rstrip("Z")
        return f"{parse_date_text(v).isoformat()} {t}"

    lo, hi = one(start, start_time), one(end, end_time)
    if datetime.fromisoformat(lo) > datetime.fromisoformat(hi):
        raise ValueError("the range starts after it ends")
    return lo, hi


def time_range(start, end, start_time="00:00:00", end_time="23:59:59") -> tuple[F.Column, F.Column]:
    lo, hi = _range_bounds(start, end, start_time, end_time)
    return F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")


def mission_seconds_range(start, end, start_time="00:00:00", end_time="23:59:59",
                          delta_time: str = "delta_time") -> F.Column:
    """A plain range on mission seconds, one second wider than the time range.

    It selects a superset of the rows whose rounded time is in range, and as
    a simple comparison it reaches the Parquet scan, so row groups outside
    the range are skipped before the exact test on the rounded time.
    """
    lo, hi = _range_bounds(start, end, start_time, end_time)
    epoch = datetime(2018, 1, 1)
    s0 = (datetime.fromisoformat(lo) - epoch).total_seconds() - 1.0
    s1 = (datetime.fromisoformat(hi) - epoch).total_seconds() + 1.0
    return (F.col(delta_time) >= s0) & (F.col(delta_time) <= s1)


def filter_time(points: DataFrame, start, end, start_time="00:00:00", end_time="23:59:59",
                delta_time: str = "delta_time") -> DataFrame:
    """Rows whose mission time lies in an inclusive range; adds ``ts``."""
    lo, hi = time_range(start, end, start_time, end_time)
    coarse = mission_seconds_range(start, end, start_time, end_time, delta_time)
    return points.filter(coarse).withColumn("ts", mission_time(delta_time)).filter(F.col("ts").between(lo, hi))


def filter_orbit(points: DataFrame, cycles: Sequence[int] | None = None,
                 tracks: Sequence[int] | None = None) -> DataFrame:
    """Rows in any listed cycle and any listed track; a missing list means all.

    ``isin`` on partition columns prunes whole folders of a partitioned store.
    """
    out = points
    for name, values, hi in (("cycle", cycles, 99), ("rgt", tracks, 1387)):
        if values is None:
            continue
        values = [int(v) for v in ([values] if isinstance(values, int) else values)]
        if any(v < 1 or v > hi for v in values):
            raise ValueError(f"{name} values must lie in 1..{hi}")
        out = out.filter(F.col(name).isin(*values))
    return out


SURFACE_TYPES = {"land": 0, "ocean": 1, "sea_ice": 2, "land_ice": 3, "inland_water": 4}


def filter_signal_photons(points: DataFrame, surface_type: int = 3, min_conf: int = 3) -> DataFrame:
    """Photons whose confidence for one surface type reaches a threshold; adds ``conf``."""
    conf = F.get(F.col("signal_conf"), surface_type)
    return points.withColumn("conf", conf).filter(F.col("conf") >= min_conf)


def signal_photon_rate(points: DataFrame, surface_type: int = 3, min_conf: int = 3) -> DataFrame:
    """Share of photons per granule and beam that count as signal for a surface type."""
    d = distinct_measurements(points.filter(F.col("signal_conf").isNotNull()))
    hit = F.coalesce(F.get(F.col("signal_conf"), surface_type) >= min_conf, F.lit(False))
    out = d.groupBy("granule_id", "beam").agg(
        F.count(F.lit(1)).alias("n_photons"),
        F.sum(F.when(hit, 1).otherwise(0)).cast("bigint").alias("n_signal"),
    )
    return out.withColumn("rate", F.col("n_signal") / F.col("n_photons"))


# ---------------------------------------------------------------- labels and times


def label_beams(points: DataFrame, beam: str = "beam", sc_orient: str = "sc_orient") -> DataFrame:
    """Track kind, pair, side and laser spot number of each row.

    For beams gtNx, k = 2 * (N - 1) + (1 for 'l', 2 for 'r'); the spot is k
    when the spacecraft flies backward (0) and 7 - k forward (1); unknown
    orientation has no spot. ``profile_N`` and ``ptN`` tracks have no side or spot.
    """
    b = F.col(beam)
    gt = b.rlike(r"^gt[1-3][lr]$")
    prof = b.rlike(r"^profile_[0-9]+$")
    pt = b.rlike(r"^pt[0-9]+$")
    kind = F.when(gt, "gt").when(prof, "profile").when(pt, "pt")
    pair = (
        F.when(gt, F.substring(b, 3, 1).cast("int"))
        .when(prof, F.regexp_extract(b, r"^profile_([0-9]+)$", 1).try_cast("int"))
        .when(pt, F.regexp_extract(b, r"^pt([0-9]+)$", 1).try_cast("int"))
    )
    side = F.when(gt, F.substring(b, 4, 1))
    k = F.lit(2) * (pair - 1) + F.when(side == "l", 1).otherwise(2)
    spot = F.when(gt & (F.col(sc_orient) == 0), k).when(gt & (F.col(sc_orient) == 1), F.lit(7) - k)
    return points.withColumns(
        {
            "track_kind": kind,
            "pair": pair.cast("int"),
            "side": side,
            "spot": spot.cast("int"),
        }
    )


def normalize_times(points: DataFrame, records: DataFrame) -> DataFrame:
    """Measurements and granules on one UTC time axis (TIMESTAMP_NTZ)."""
    p = distinct_measurements(points.select(*KEY, "delta_time")).filter(is_number("delta_time"))
    p = p.select(F.lit("point").alias("kind"), *KEY, mission_time("delta_time").alias("ts"))
    g = latest_records(records.select("producer_granule_id", "id", "updated", "time_start"))
    g = g.select(
        F.lit("granule").alias("kind"),
        F.col("producer_granule_id").alias("granule_id"),
        F.lit(None).cast("string").alias("beam"),
        F.lit(None).cast("string").alias("grp"),
        F.lit(None).cast("bigint").alias("seq"),
        parse_iso_time("time_start").alias("ts"),
    ).filter(F.col("ts").isNotNull())
    return p.unionByName(g)


def project_points(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Web Mercator x and y in metres (radius 6378137 m)."""
    return points.withColumns({"x": web_mercator_x(lon), "y": web_mercator_y(lat)})


# ---------------------------------------------------------------- validation and stacking


def measurement_quality_report(points: DataFrame) -> DataFrame:
    """Per granule validation counts.

    Copies are counted while de-duplicating (one hash aggregate on the key),
    then a second, much smaller aggregate rolls measurements up per granule.
    """
    per_key = points.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("h", ignorenulls=False).alias("h"),
        F.first("lon", ignorenulls=False).alias("lon"),
        F.first("lat", ignorenulls=False).alias("lat"),
        F.first("delta_time", ignorenulls=False).alias("delta_time"),
        F.first("quality", ignorenulls=False).alias("quality"),
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    out = per_key.groupBy("granule_id").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_measurements"),
        n((F.abs(F.col("h")) >= 1e38) & ~F.isnan("h")).alias("n_fill"),
        n(F.col("h").isNull() | F.isnan("h")).alias("n_nan_h"),
        n(~is_number("lon") | ~is_number("lat")).alias("n_no_position"),
        n(~is_number("delta_time")).alias("n_no_time"),
        n(F.col("quality") == 1).alias("n_suspect"),
        F.size(F.collect_set("beam")).cast("int").alias("n_beams"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return out.withColumn("n_repeats", F.col("n_rows") - F.col("n_measurements")).select(
        "granule_id", "n_rows", "n_measurements", "n_repeats", "n_fill", "n_nan_h",
        "n_no_position", "n_no_time", "n_suspect", "n_beams", "first_seq", "last_seq",
    )


def stack_granules(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack per-granule or per-beam frames whose columns differ (missing columns become null)."""
    if not frames:
        raise ValueError("give at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def combine_granules(points: DataFrame) -> DataFrame:
    """One row per granule and granule index, flagging indices shared by several granules.

    ``gran_idx = rgt * 100 + cycle`` is not unique (regions of one orbit share it).
    """
    d = distinct_measurements(points.select(*KEY, "rgt", "cycle"))
    d = d.withColumn("gran_idx", F.col("rgt").cast("bigint") * 100 + F.col("cycle"))
    per = d.groupBy("granule_id", "gran_idx").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("beam").cast("int").alias("n_beams")
    )
    shared = per.groupBy("gran_idx").agg(F.count_distinct("granule_id").alias("_g"))
    return per.join(shared, "gran_idx").select(
        "granule_id", "gran_idx", "n_rows", "n_beams", (F.col("_g") > 1).alias("collides")
    )


# ---------------------------------------------------------------- order-based operators


def assign_photon_index(points: DataFrame) -> DataFrame:
    """Zero-based index running on across the sorted beams of each granule and group."""
    d = distinct_measurements(points.select(*KEY))
    return positions(d, ["granule_id", "grp"], ["beam", "seq"], out="photon_idx").select(
        *KEY, "photon_idx"
    )


def decimate(points: DataFrame, strides: dict[str, int] | None = None, default_stride: int = 20) -> DataFrame:
    """Every n-th measurement of each beam starting with the first (50 for ATL06, else 20)."""
    strides = {"ATL06": 50} if strides is None else strides
    d = distinct_measurements(points.select(*KEY, "product", "lon", "lat", "h"))
    numbered = positions(d, ["granule_id", "beam", "grp"], ["seq"], out="_pos")
    stride = F.lit(default_stride)
    for prod, s in strides.items():
        stride = F.when(F.col("product") == prod, F.lit(s)).otherwise(stride)
    return numbered.filter(F.col("_pos") % stride == 0).select(*KEY, "product", "lon", "lat", "h")


def valid_positions(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    return points.filter(is_number(lon) & is_number(lat))


def valid_heights(points: DataFrame, h: str = "h") -> DataFrame:
    return points.filter(is_valid_height(h))
