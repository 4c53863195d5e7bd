"""Ocean-profile searches, level selection, merges and co-location with altimetry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarframe.functions.geometry import haversine_km, ring_crosses_dateline
from polarframe.functions.values import MEASUREMENT_KEY, is_number, is_valid_height, seconds_since_epoch
from polarframe.operators.catalog import search_granules
from polarframe.operators.points import filter_bbox, filter_polygon, time_range
from polarframe.sources.profiles import MEASURES, checked_profiles, profile_levels

KEY = list(MEASUREMENT_KEY)


def parse_pressure_range(pres_range: str | Sequence[float] | None) -> tuple[float, float] | None:
    """``"shallow,deep"`` text (or a pair) as an inclusive pressure range."""
    if pres_range is None:
        return None
    if isinstance(pres_range, str):
        lo, hi = (float(v) for v in pres_range.split(","))
    else:
        lo, hi = (float(v) for v in pres_range)
    if lo > hi:
        raise ValueError("the pressure range must be shallow,deep")
    return lo, hi


def search_profiles(raw: DataFrame, bbox, start, end, measures: Sequence[str] = ("temperature",),
                    pres_range=None, ring: Sequence[tuple[float, float]] | None = None) -> DataFrame:
    """Well-formed profiles in the area and time range carrying every requested measure.

    The area is a box, or the polygon ``ring`` of (lon, lat) corners where that is given.
    With a pressure range, at least one level must have a pressure inside it.
    """
    lo, hi = time_range(start, end)
    c = checked_profiles(raw).filter(F.col("reason").isNull())
    c = filter_bbox(c, bbox) if ring is None else filter_polygon(c, ring)
    c = c.filter(F.col("date").between(lo, hi))
    for m in measures:
        c = c.filter(F.array_contains("names", m))
    pr = parse_pressure_range(pres_range)
    if pr is not None:
        idx = F.array_position(F.col("names"), "pressure")
        pres = F.when(idx > 0, F.get(F.col("data"), (idx - 1).cast("int")))
        c = c.filter(F.exists(pres, lambda v: v.try_cast("double").between(pr[0], pr[1])))
    return c


def select_profile_levels(levels: DataFrame, measures: Sequence[str], pres_range=None) -> DataFrame:
    """Pressure plus each requested measure with its QC column, inside a pressure range."""
    for m in measures:
        if m not in MEASURES:
            raise ValueError(f"unknown measure {m!r}")
    cols = ["profile_id", "level", "lat", "lon", "date", "pressure"]
    for m in measures:
        if m != "pressure":
            cols += [m, f"{m}_argoqc"]
    out = levels.select(*cols).filter(F.col("pressure").isNotNull())
    pr = parse_pressure_range(pres_range)
    if pr is not None:
        out = out.filter(F.col("pressure").between(pr[0], pr[1]))
    return out


def merge_levels(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer merge on every shared column, nulls matching nulls (not an upsert).

    Matching pairs give one row each; unmatched rows of either side keep the
    other side's columns null. Null-safe keys (``<=>``) still plan as a
    shuffle or broadcast equi-join.
    """
    shared = [c for c in existing.columns if c in new.columns]
    e = existing.select(*[F.col(c).alias(f"_e_{c}") if c in shared else F.col(c) for c in existing.columns])
    n = new.select(*[F.col(c).alias(f"_n_{c}") if c in shared else F.col(c) for c in new.columns])
    cond = None
    for c in shared:
        t = F.col(f"_e_{c}").eqNullSafe(F.col(f"_n_{c}"))
        cond = t if cond is None else cond & t
    j = e.join(n, cond, "full")
    out_cols = [F.coalesce(F.col(f"_e_{c}"), F.col(f"_n_{c}")).alias(c) for c in shared]
    out_cols += [F.col(c) for c in existing.columns if c not in shared]
    out_cols += [F.col(c) for c in new.columns if c not in shared]
    return j.select(*out_cols)


def nearby_measurements(points: DataFrame, profiles: DataFrame, max_km: float = 25.0, max_seconds: float = 259200.0,
                        cell_deg: float = 0.25, carry: Sequence[str] = ()) -> DataFrame:
    """Pairs of a measurement and a profile within ``max_km`` and ``max_seconds`` (both inclusive).

    Each pair is one row with its distance ``_km`` and the measurement's ``carry`` columns.

    A band join: each measurement gets one (lat, lon, time) cell key; each
    profile is copied to every cell its reach can touch (more longitude cells
    near the poles). The join is then an equi-join on cell keys, and the exact
    haversine and time tests run on candidate pairs only. Profiles are few
    next to measurements, so their copies stay small.
    """
    if max_km / 111.19 > cell_deg:
        raise ValueError("cell_deg must exceed the distance reach in degrees")
    per_turn = int(round(360 / cell_deg))
    reach_deg = max_km / 111.19
    # Repeated rows are removed after the join, where only points near a
    # profile remain, instead of shuffling every measurement beforehand.
    p = points.select(*KEY, "lon", "lat", "delta_time", *carry).filter(
        is_number("lon") & is_number("lat") & is_number("delta_time")
    )
    p = p.withColumns(
        {
            "_ky": F.floor(F.col("lat") / cell_deg).cast("bigint"),
            "_kx": F.pmod(F.floor(F.col("lon") / cell_deg).cast("bigint"), F.lit(per_turn)),
            "_kt": F.floor(F.col("delta_time") / max_seconds).cast("bigint"),
        }
    )
    q = profiles.select("profile_id", F.col("lon").alias("p_lon"), F.col("lat").alias("p_lat"), "date")
    q = q.withColumn("_pt", seconds_since_epoch("date"))
    # Longitude reach in cells at the most poleward latitude the reach can touch.
    polar = F.least(F.abs("p_lat") + F.lit(reach_deg + cell_deg), F.lit(90.0))
    span = F.lit(reach_deg) / F.cos(F.radians(polar))
    nlon = F.when(polar >= 89.0, F.lit(per_turn)).otherwise(F.ceil(span / cell_deg) + 1)
    nlon = F.least(nlon, F.lit(per_turn)).cast("int")
    base_x = F.floor(F.col("p_lon") / cell_deg).cast("bigint")
    q = q.select(
        "*",
        F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_dy"),
    ).select("*", F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_dt"))
    q = q.select(
        "*",
        F.explode(
            F.when(nlon >= per_turn, F.sequence(F.lit(0), F.lit(per_turn - 1)))
            .otherwise(F.sequence(-nlon, nlon))
        ).alias("_dx"),
        nlon.alias("_nlon"),
    )
    q = q.select(
        "profile_id", "p_lon", "p_lat", "_pt",
        (F.floor(F.col("p_lat") / cell_deg).cast("bigint") + F.col("_dy")).alias("_ky"),
        F.when(F.col("_nlon") >= per_turn, F.col("_dx"))
        .otherwise(F.pmod(base_x + F.col("_dx"), F.lit(per_turn))).alias("_kx"),
        (F.floor(F.col("_pt") / max_seconds).cast("bigint") + F.col("_dt")).alias("_kt"),
    ).dropDuplicates(["profile_id", "_ky", "_kx", "_kt"])
    cand = p.join(q, ["_ky", "_kx", "_kt"])
    dist = haversine_km("lon", "lat", "p_lon", "p_lat")
    cand = cand.withColumn("_km", dist).filter(
        (F.col("_km") <= max_km) & (F.abs(F.col("delta_time") - F.col("_pt")) <= max_seconds)
    )
    return cand.dropDuplicates(["profile_id", *KEY])


def colocate(points: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles and granules that meet within 25 km and 3 days: measurements paired and least distance."""
    return nearby_measurements(points, profiles).groupBy("profile_id", "granule_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("_km").alias("min_km")
    )


def surface_match(points: DataFrame, checked: DataFrame) -> DataFrame:
    """Mean sea-ice or ocean height near each well-formed profile, beside its uppermost temperature.

    Photons count when their ocean confidence is medium or high. The surface is
    the level with the least pressure that also has a temperature; a profile
    without one keeps its row, with nulls.
    """
    ocean_photon = (F.col("product") == "ATL03") & (F.get("signal_conf", F.lit(1)) >= 3)
    heights = points.filter((F.col("product").isin("ATL07", "ATL12") | ocean_photon) & is_valid_height("h"))
    good = checked.filter("reason is null")
    matches = nearby_measurements(heights, good, carry=("product", "h")).groupBy("profile_id", "granule_id").agg(
        F.min("product").alias("product"), F.count(F.lit(1)).alias("n_points"), F.avg("h").alias("mean_h"), F.min("_km").alias("min_km")
    )
    levels = profile_levels(good, ("pressure", "temperature")).filter("pressure is not null and temperature is not null")
    top = levels.groupBy("profile_id").agg(F.min(F.struct("pressure", "level", "temperature")).alias("_top"))
    return matches.join(top, "profile_id", "left").select(
        *matches.columns, F.col("_top.pressure").alias("surface_pressure"), F.col("_top.temperature").alias("surface_temperature")
    )


def search_all(catalog: DataFrame, profiles_raw: DataFrame, bbox, start, end,
               measures: Sequence[str] = (), ring: Sequence[tuple[float, float]] | None = None) -> DataFrame:
    """One area and time window over the altimetry catalog and the ocean profiles.

    The area is a box, or the polygon ``ring`` where that is given; a ring
    across the date line has to be given as two.
    """
    if ring is not None and ring_crosses_dateline([x for x, _ in ring]):
        raise ValueError("split a ring that crosses the date line in two")
    alt = search_granules(catalog, bbox, _full_time(start, True), _full_time(end, False), timeless_products=(), ring=ring)
    alt = alt.select(
        F.lit("altimetry").alias("dataset"), F.col("granule_id").alias("item_id"), F.col("time_start").alias("ts"),
        F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"),
    )
    prof = search_profiles(profiles_raw, bbox, start, end, measures, ring=ring).select(
        F.lit("profiles").alias("dataset"), F.col("profile_id").alias("item_id"), F.col("date").alias("ts"),
        "lon", "lat",
    )
    return alt.unionByName(prof)


def _full_time(v, is_start: bool) -> str:
    """A date alone gets the default start or end time of day."""
    s = str(v)
    if len(s) <= 10:
        return s + (" 00:00:00" if is_start else " 23:59:59")
    return s


def profile_rows(raw: DataFrame, measures=MEASURES) -> DataFrame:
    return profile_levels(checked_profiles(raw), measures)

