"""Operators over the granule catalog: indexing, summaries and searches.

All of these work on catalog records (one row per granule record). They are
small next to the measurement tables, but are still written as plain
DataFrame plans: aggregations combine partially before any shuffle, lookups
join to tables of bounded size, and nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarframe.functions.geometry import (
    ring_envelope,
    sql_ring_literal,
    sql_ring_meets_box,
    sql_ring_meets_ring,
    validate_bbox,
)
from polarframe.functions.names import NAME_FIELDS, name_product_prefix, wildcard_regex, with_name_fields
from polarframe.functions.values import pad_version, parse_decimal, parse_iso_time, strip_text
from polarframe.sources.catalog import footprint_rings, latest_records


def enrich_granules(records: DataFrame, name_col: str = "producer_granule_id") -> DataFrame:
    """One row per distinct granule name with the fields its name encodes."""
    names = records.select(F.col(name_col).alias("granule_id")).distinct()
    return with_name_fields(names, "granule_id").select("granule_id", *NAME_FIELDS)


def parsed_names(records: DataFrame, name_col: str = "producer_granule_id") -> DataFrame:
    """Distinct granule names whose name parses (product and start time present)."""
    return enrich_granules(records, name_col).filter(F.col("product").isNotNull())


def granule_summary(records: DataFrame) -> DataFrame:
    """Count, sized count, total and mean size in MB per product.

    Each granule is sized by its latest record; sizes that are null, empty or
    not numbers are missing and do not count towards the mean.
    """
    latest = latest_records(records.select("producer_granule_id", "id", "updated", "granule_size"))
    sized = latest.select(
        name_product_prefix("producer_granule_id").alias("product"),
        parse_decimal("granule_size").alias("size_mb"),
    )
    out = sized.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_granules"),
        F.count("size_mb").alias("n_sized"),
        F.sum("size_mb").alias("total_mb"),
    )
    return out.withColumn(
        "mean_mb", F.when(F.col("n_sized") > 0, F.col("total_mb") / F.col("n_sized"))
    ).withColumn("total_mb", F.when(F.col("n_sized") > 0, F.col("total_mb")))


def granule_time_gaps(records: DataFrame) -> DataFrame:
    """Per product and track, the cycles without a granule between the product's first and last cycle."""
    have = parsed_names(records).select("product", "rgt", "cycle").distinct()
    span = have.groupBy("product").agg(F.min("cycle").alias("_first"), F.max("cycle").alias("_last"))
    tracks = have.select("product", "rgt").distinct().join(span, "product")
    expected = tracks.select("product", "rgt", F.explode(F.sequence("_first", "_last")).alias("cycle"))
    return expected.join(have, ["product", "rgt", "cycle"], "left_anti")


def orbit_coverage(records: DataFrame) -> DataFrame:
    """Distinct cycles and reference ground tracks present, per product.

    ``collect_set`` is bounded here: a product has at most a few dozen cycles
    and 1387 tracks.
    """
    names = parsed_names(records)
    return names.groupBy("product").agg(
        F.sort_array(F.collect_set("cycle")).alias("cycles"),
        F.sort_array(F.collect_set("rgt")).alias("tracks"),
        F.count(F.lit(1)).alias("n_granules"),
    )


DATA_LINK_TYPES = ("application/x-hdf5", "application/x-hdfeos")


def granule_links(records: DataFrame) -> DataFrame:
    """Data download URLs ('data') and bucket URLs ('s3') of each granule."""
    links = records.select(
        F.col("producer_granule_id").alias("granule_id"), F.explode("links").alias("l")
    )
    is_data = F.col("l.rel").endswith("data#") & F.col("l.type").isin(*DATA_LINK_TYPES)
    is_s3 = F.col("l.href").startswith("s3") & (
        F.col("l.href").endswith(".h5") | F.col("l.href").endswith("nc")
    )
    kinds = F.array_compact(
        F.array(F.when(is_data, F.lit("data")), F.when(is_s3, F.lit("s3")))
    )
    return (
        links.select("granule_id", F.explode(kinds).alias("kind"), F.col("l.href").alias("url"))
        .distinct()
    )


def filter_granule_names(records: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Granule names matching any wildcard pattern; ``matched_by`` is the first match (1-based)."""
    if not patterns:
        raise ValueError("give at least one pattern")
    names = records.select(F.col("producer_granule_id").alias("granule_id")).distinct()
    which = None
    for i, p in reversed(list(enumerate(patterns, start=1))):
        hit = F.col("granule_id").rlike(wildcard_regex(p))
        which = F.when(hit, F.lit(i)) if which is None else F.when(hit, F.lit(i)).otherwise(which)
    return names.withColumn("matched_by", which.cast("int")).filter(F.col("matched_by").isNotNull())


def latest_cycles(records: DataFrame, n: int = 1) -> DataFrame:
    """Granules in the last ``n`` cycle numbers of each product.

    Compares cycle numbers, not ranks: with cycles {4, 7, 8} and n = 3 only
    7 and 8 are kept. With fewer than ``n`` distinct cycles all are kept.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    names = parsed_names(records).select("granule_id", "product", "cycle")
    per_product = names.groupBy("product").agg(
        F.max("cycle").alias("_max"), F.count_distinct("cycle").alias("_d")
    )
    # One row per product name: safe to broadcast.
    joined = names.join(F.broadcast(per_product), "product")
    keep = (F.col("_d") < n) | (F.col("cycle") > F.col("_max") - n)
    return joined.filter(keep).select("granule_id", "product", "cycle")


def resolve_versions(records: DataFrame, collections_raw: DataFrame) -> DataFrame:
    """Version of each granule against the latest collection version and its collection id."""
    names = parsed_names(records).select("granule_id", "product", F.col("release").alias("version"))
    coll = collections_raw.select(
        "id",
        F.upper(strip_text("short_name")).alias("product"),
        pad_version("version_id").alias("version"),
    )
    latest = coll.groupBy("product").agg(F.max("version").alias("latest_version"))
    ids = coll.groupBy("product", "version").agg(F.min("id").alias("collection_id"))
    # Both lookups come from the fixed collection table (products x versions).
    out = names.join(latest, "product", "left").join(ids, ["product", "version"], "left")
    outdated = F.when(F.col("latest_version").isNotNull(), F.col("version") < F.col("latest_version"))
    return out.select(
        "granule_id", "product", "version", "latest_version", outdated.alias("outdated"), "collection_id"
    )


def _lit_ts(t: datetime | str) -> F.Column:
    return F.lit(str(t)).cast("timestamp_ntz")


def shifted_footprints() -> F.Column:
    """Footprint rings, each with +360 on negative longitudes when it jumps the date line."""
    return F.expr(
        """transform(__rings__, r_ ->
             CASE WHEN exists(sequence(1, greatest(size(r_) - 1, 1)),
                              k_ -> size(r_) >= 2 AND abs(r_[k_].x - r_[k_ - 1].x) > 180)
                  THEN transform(r_, p_ -> named_struct('x', CASE WHEN p_.x < 0 THEN p_.x + 360 ELSE p_.x END, 'y', p_.y))
                  ELSE r_ END)"""
    )


def with_footprints(latest: DataFrame) -> DataFrame:
    """Add ``rings``: parsed, date-line-shifted footprint rings."""
    raw = latest.withColumn("__rings__", footprint_rings())
    return raw.withColumn("rings", shifted_footprints()).drop("__rings__")


def footprint_meets_box(w, s, e, n) -> F.Column:
    """Some footprint ring meets the box (columns or numbers).

    A ring whose envelope misses the box is rejected by four comparisons
    before the exact vertex, corner and edge tests run.
    """
    w, s, e, n = (str(float(v)) if isinstance(v, (int, float)) else v for v in (w, s, e, n))
    envelope = (
        f"array_min(transform(rr_, p_ -> p_.x)) <= {e} AND array_max(transform(rr_, p_ -> p_.x)) >= {w}"
        f" AND array_min(transform(rr_, p_ -> p_.y)) <= {n} AND array_max(transform(rr_, p_ -> p_.y)) >= {s}"
    )
    return F.expr(f"exists(rings, rr_ -> size(rr_) > 0 AND {envelope} AND {sql_ring_meets_box('rr_', w, s, e, n)})")


def footprint_meets_ring(ring: str) -> F.Column:
    """Some footprint ring shares a place with the ring in a column."""
    return F.expr(f"exists(rings, f_ -> size(f_) > 0 AND {sql_ring_meets_ring('f_', ring)})")


def granules_in_time(
    records: DataFrame,
    start: datetime | str,
    end: datetime | str,
    product: str | None = None,
    release: str | None = None,
    cycles: Sequence[int] | None = None,
    tracks: Sequence[int] | None = None,
    timeless_products: Sequence[str] = ("ATL11",),
) -> DataFrame:
    """Granules whose time span overlaps the range, with ``time_start``, ``time_end`` and footprint ``rings``.

    A granule without ``time_end`` is taken to end at its start. Products in
    ``timeless_products`` (repeat-track ATL11 by default) skip the time test and
    the cycle list.
    """
    latest = latest_records(
        records.select("producer_granule_id", "id", "updated", "time_start", "time_end", "polygons")
    )
    named = with_name_fields(latest, "producer_granule_id", ("product", "release", "cycle", "rgt"), prefix="_n_")
    # Repeat-track names carry no start time or cycle: their product is the name prefix.
    repeat_track = F.col("producer_granule_id").startswith("ATL11_")
    g = named.select(
        F.col("producer_granule_id").alias("granule_id"),
        "polygons",
        F.coalesce("_n_product", F.when(repeat_track, name_product_prefix("producer_granule_id"))).alias("product"),
        F.coalesce(
            "_n_release", F.when(repeat_track, F.regexp_extract("producer_granule_id", r"_(\d{3})_\d{2}\.", 1))
        ).alias("release"),
        F.col("_n_cycle").alias("cycle"),
        F.coalesce("_n_rgt", F.regexp_extract("producer_granule_id", r"^ATL11_(\d{4})", 1).try_cast("int")).alias("rgt"),
        parse_iso_time("time_start").alias("time_start"),
        parse_iso_time("time_end").alias("time_end"),
    )
    if product is not None:
        g = g.filter(F.col("product") == product)
    if release is not None:
        g = g.filter(F.col("release") == release)
    if cycles and product not in timeless_products:
        g = g.filter(F.col("cycle").isin(*[int(c) for c in cycles]))
    if tracks:
        g = g.filter(F.col("rgt").isin(*[int(t) for t in tracks]))
    span_end = F.coalesce("time_end", "time_start")
    in_time = (F.col("time_start") <= _lit_ts(end)) & (span_end >= _lit_ts(start))
    # Repeat-track products span the whole mission, so they skip the time test.
    if timeless_products:
        in_time = in_time | F.col("product").isin(*timeless_products)
    return with_footprints(g.filter(in_time)).select("granule_id", "time_start", "time_end", "rings")


def search_granules(
    records: DataFrame,
    bbox: Sequence[float] | None,
    start: datetime | str,
    end: datetime | str,
    *args,
    ring: Sequence[tuple[float, float]] | None = None,
    **selection,
) -> DataFrame:
    """Granules whose footprint meets the area and whose time span overlaps the range.

    The area is a box, or the polygon ``ring`` where that is given. Further
    arguments select products, releases, cycles and tracks, as in ``granules_in_time``.

    Metadata only: the result is a superset of the granules that hold rows in
    the area.
    """
    w, s, e, n = validate_bbox(bbox if ring is None else ring_envelope(ring))
    g = granules_in_time(records, start, end, *args, **selection)
    if ring is not None:
        g = g.filter(footprint_meets_box(w, s, e, n)).withColumn("_area", F.expr(sql_ring_literal(ring)))
        g = g.filter(footprint_meets_ring("_area"))
    elif w <= e:
        g = g.filter(footprint_meets_box(w, s, e, n))
    else:
        # A box across the date line is the union of its two halves.
        g = g.filter(footprint_meets_box(w, s, 180.0, n) | footprint_meets_box(-180.0, s, e, n))
    return g.select("granule_id", "time_start", "time_end")


def preview_granules(
    records: DataFrame,
    start: datetime | str,
    end: datetime | str,
    threshold: int = 300,
    n: int = 100,
) -> DataFrame:
    """First ``n`` granules in time order when more than ``threshold`` match, else all.

    Only the first ``threshold + 1`` hits are ever ranked (a distributed
    top-k), so the window below runs over a bounded number of rows.
    """
    latest = latest_records(records.select("producer_granule_id", "id", "updated", "time_start"))
    hits = latest.select(
        F.col("producer_granule_id").alias("granule_id"), parse_iso_time("time_start").alias("time_start")
    ).filter(F.col("time_start").between(_lit_ts(start), _lit_ts(end)))
    head = hits.orderBy("time_start", "granule_id").limit(threshold + 1)
    w = Window.orderBy("time_start", "granule_id")
    ranked = head.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "_hits", F.count(F.lit(1)).over(Window.partitionBy())
    )
    keep = (F.col("_hits") <= threshold) | (F.col("rank") <= n)
    return ranked.filter(keep).select("granule_id", "time_start", "rank")
