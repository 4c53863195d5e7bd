"""Column rules for missing values, measurement keys and time axes.

Every operator applies the same definitions of "valid height", "fill value"
and "measurement time", so they live here as column expressions that stay
inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement is identified by its file, beam, top group and array position.
MEASUREMENT_KEY = ("granule_id", "beam", "grp", "seq")

# Float fill values in the granule files are 3.4028235E38 (float32 max); anything
# of this magnitude or more is treated as missing.
FILL_MAGNITUDE = 1e38

# Gridded products mark missing cells with this value (or anything below it).
GRID_NODATA = -9999.0

# Mission time counts seconds from 2018-01-01T00:00:00 UTC.
MISSION_EPOCH = "2018-01-01 00:00:00"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the value is neither null nor NaN."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_valid_height(c: Column | str) -> Column:
    """True for a usable height: not null, not NaN and below the fill magnitude."""
    c = col(c)
    return is_number(c) & (F.abs(c) < F.lit(FILL_MAGNITUDE))


def nan_as_null(c: Column | str) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def fill_as_null(c: Column | str) -> Column:
    """NaN and fill values become null; other values pass unchanged."""
    c = col(c)
    return F.when(is_valid_height(c), c)


def large_as_null(c: Column | str) -> Column:
    """Values of fill magnitude become null; NaN is kept as given."""
    c = col(c)
    return F.when(~(F.abs(c) >= F.lit(FILL_MAGNITUDE)) | F.isnan(c), c)


def nodata_as_null(c: Column | str, nodata: float = GRID_NODATA) -> Column:
    c = col(c)
    return F.when(~(c <= F.lit(nodata)), c)


def mission_time(delta_time: Column | str) -> Column:
    """Mission-epoch seconds as TIMESTAMP_NTZ, rounded to the microsecond.

    The seconds are scaled to microseconds and rounded as a double (the
    exact binary value decides), then added to the epoch, so the result does
    not depend on the session time zone. Null or NaN seconds give null.
    """
    dt = col(delta_time)
    micros = F.round(dt * F.lit(1e6)).try_cast("bigint")
    stamp = F.timestamp_add("MICROSECOND", micros, F.lit(MISSION_EPOCH).cast("timestamp_ntz"))
    return F.when(is_number(dt), stamp)


def seconds_since_epoch(ts: Column | str) -> Column:
    """Seconds (with fraction) from the mission epoch to a TIMESTAMP_NTZ."""
    micros = F.timestamp_diff(
        "MICROSECOND", F.lit(MISSION_EPOCH).cast("timestamp_ntz"), col(ts)
    )
    return micros / F.lit(1e6)


# ISO-8601 date and time, optional fraction and optional trailing Z.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"


def parse_iso_time(c: Column | str) -> Column:
    """ISO-8601 UTC text to TIMESTAMP_NTZ with the zone letter dropped.

    Text that is not of the ISO shape, or not a real date and time, is null.
    """
    c = col(c)
    return F.when(
        c.rlike(ISO_TIME_PATTERN),
        F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"),
    )


def parse_decimal(c: Column | str) -> Column:
    """Numbers held as text: null when null, empty or unparsable."""
    return col(c).try_cast("double")


def pad_version(c: Column | str) -> Column:
    """Left-pad a version to three characters ("6" becomes "006")."""
    c = col(c)
    return F.when(F.length(c) < 3, F.lpad(c, 3, "0")).otherwise(c)


def strip_text(c: Column | str) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
