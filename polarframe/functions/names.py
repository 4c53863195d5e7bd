"""Granule file names and wildcard patterns.

Granule names encode their orbit address:
``PRODUCT[-HH]_YYYYMMDDhhmmss_TTTTCCRR_VVV_RR.ext`` — product, optional
hemisphere, start time, reference ground track, cycle, region, release and
revision. Parsing is pure column work (``regexp_extract``), so it runs inside
generated code on the executors.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarframe.functions.values import col

# Searched anywhere in the name (a "processed_" prefix is accepted), case-sensitive.
GRANULE_NAME_PATTERN = (
    r"(ATL\d{2})(?:-(\d{2}))?_(\d{14})_(\d{4})(\d{2})(\d{2})_(\d{3})_(\d{2})\..+"
)

NAME_FIELDS = (
    "product",
    "hemisphere",
    "start_time",
    "rgt",
    "cycle",
    "region",
    "release",
    "revision",
)


def _group(name: Column, i: int) -> Column:
    return F.regexp_extract(name, GRANULE_NAME_PATTERN, i)


def parse_granule_name(name: Column | str) -> dict[str, Column]:
    """Column expressions for each field encoded in a granule name.

    A name that does not match, or whose start time is not a real date and
    time, gives null in every field.
    """
    name = col(name)
    stamp = _group(name, 3)
    seconds = stamp.substr(13, 2).try_cast("int")
    start = F.try_make_timestamp_ntz(
        stamp.substr(1, 4).try_cast("int"),
        stamp.substr(5, 2).try_cast("int"),
        stamp.substr(7, 2).try_cast("int"),
        stamp.substr(9, 2).try_cast("int"),
        stamp.substr(11, 2).try_cast("int"),
        seconds,
    )
    # make_timestamp rolls second 60 into the next minute; that is not a real time.
    start = F.when(seconds < 60, start)
    ok = name.rlike(GRANULE_NAME_PATTERN) & start.isNotNull()

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    hemi = _group(name, 2)
    return {
        "product": keep(_group(name, 1)),
        "hemisphere": keep(F.when(hemi != "", hemi.try_cast("int"))),
        "start_time": keep(start),
        "rgt": keep(_group(name, 4).try_cast("int")),
        "cycle": keep(_group(name, 5).try_cast("int")),
        "region": keep(_group(name, 6).try_cast("int")),
        "release": keep(_group(name, 7)),
        "revision": keep(_group(name, 8)),
    }


def with_name_fields(df: DataFrame, name: str, fields: Sequence[str] = NAME_FIELDS, prefix: str = "") -> DataFrame:
    """Add the name fields as columns, matching and validating each name once.

    The match groups and the start time are computed in one projection and
    the fields read from them, so the plan does not repeat the pattern for
    every field.
    """
    groups = {i: F.regexp_extract(F.col(name), GRANULE_NAME_PATTERN, i) for i in range(1, 9)}
    staged = df.withColumn("__m", F.struct(*[groups[i].alias(f"g{i}") for i in range(1, 9)]))
    stamp = F.col("__m.g3")
    seconds = stamp.substr(13, 2).try_cast("int")
    start = F.try_make_timestamp_ntz(
        stamp.substr(1, 4).try_cast("int"), stamp.substr(5, 2).try_cast("int"), stamp.substr(7, 2).try_cast("int"),
        stamp.substr(9, 2).try_cast("int"), stamp.substr(11, 2).try_cast("int"), seconds,
    )
    staged = staged.withColumn("__t", F.when((stamp != "") & (seconds < 60), start))
    ok = F.col("__t").isNotNull()
    hemi = F.col("__m.g2")
    cols = {
        "product": F.col("__m.g1"),
        "hemisphere": F.when(hemi != "", hemi.try_cast("int")),
        "start_time": F.col("__t"),
        "rgt": F.col("__m.g4").try_cast("int"),
        "cycle": F.col("__m.g5").try_cast("int"),
        "region": F.col("__m.g6").try_cast("int"),
        "release": F.col("__m.g7"),
        "revision": F.col("__m.g8"),
    }
    out = staged.withColumns({prefix + f: F.when(ok, cols[f]) for f in fields})
    return out.drop("__m", "__t")


def name_product_prefix(name: Column | str) -> Column:
    """Leading text of a name up to the first '_' or '-'."""
    return F.regexp_extract(col(name), r"^([^_-]*)", 1)


def base_name(path: Column | str) -> Column:
    """Last '/'-separated component of a path."""
    return F.substring_index(col(path), "/", -1)


def strip_processed(name: Column | str) -> Column:
    """Delivered subset files carry a 'processed_' prefix; drop it once."""
    return F.regexp_replace(col(name), r"^processed_", "")


def wildcard_regex(pattern: str) -> str:
    """Whole-string regex for a '?'/'*' wildcard pattern.

    '?' is exactly one character, '*' any run (empty included); every other
    character, '_' and '-' included, matches only itself.
    """
    parts = []
    for ch in pattern:
        if ch == "?":
            parts.append(".")
        elif ch == "*":
            parts.append(".*")
        else:
            parts.append(re.escape(ch))
    return "^" + "".join(parts) + "$"


def orbit_name_pattern(product: str, cycle: int | None, track: int | None) -> str:
    """Wildcard pattern selecting granules of one cycle and/or track by name.

    Repeat-track products (ATL11) carry no cycle or start time in the name, so
    only the track is matched there.
    """
    if product == "ATL11":
        tt = "????" if track is None else f"{track:04d}"
        return f"{product}_{tt}??_*"
    tt = "????" if track is None else f"{track:04d}"
    cc = "??" if cycle is None else f"{cycle:02d}"
    return f"{product}_??????????????_{tt}{cc}??_*"
