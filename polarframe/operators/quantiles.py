"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one task, which does not scale to a product or a granule holding billions
of measurements. Here the values around each wanted rank are closed in on:

1. one aggregation gives each group's size, least and greatest value: the
   first bracket of all its ranks;
2. while a bracket holds more than ``MAX_VALUES`` values, it is split into
   bins of equal width, at most ``BINS`` and fewer for fewer values, which are
   counted in one aggregation; the bin that holds the rank is the next bracket;
3. the few values of the last bracket are sorted, and the one at the rank taken.

The result equals linear interpolation at fractional rank ``(n - 1) * p`` of
the sorted values (the definition used by numpy's default and by ``percentile``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarframe.session import materialize, run_dir

# Values that are sorted together, and bins that are ranked together.
MAX_VALUES = 10_000
BINS = 65_536
# A bin where values lie so many times as dense as on average is still small enough to be sorted.
DENSEST = 32
# Parts into which a group is split where it meets its brackets.
PARTS = 16


def bin_count(size: str, max_values: int, bins: int) -> F.Column:
    """Bins for a bracket of ``size`` values: each task sends a row for every bin it meets, so no more than it takes to narrow."""
    return F.least(F.ceil(F.col(size) * DENSEST / max_values), F.lit(bins))


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    extra: dict[str, F.Column] | None = None,
    max_values: int = MAX_VALUES,
    bins: int = BINS,
) -> DataFrame:
    """Per group of at least one column: ``n``, each percentile of ``value`` (nulls ignored) exactly, and ``extra`` aggregates.

    The input is read once for each narrowing and twice more, so it should be
    stored. ``extra`` aggregates such as means or extremes ride along with the
    first pass. Raises if the input changes between passes.
    """
    by, extra = list(by), dict(extra or {})
    folder = run_dir(df.sparkSession, "percentiles")
    given = df.filter(F.col(value).isNotNull())
    groups = given.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"), *[c.alias(name) for name, c in extra.items()]
    )
    groups = materialize(groups.filter("n > 0"), f"{folder}/groups")

    # Interpolation takes two ranks for each percentile.
    wanted = F.explode(F.array(*(F.struct(F.lit(2 * i + side).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs) for side in (0, 1))))
    rank = F.least(F.floor((F.col("n") - 1) * F.col("w.p")) + F.col("w.i") % 2, F.col("n") - 1)
    brackets = groups.withColumn("w", wanted).select(*by, F.col("w.i").alias("_i"), rank.alias("_k"), "_lo", "_hi", F.col("n").alias("_size"))

    part = F.pmod(F.hash(value), F.lit(PARTS)).alias("_part")
    values = given.select(*by, F.col(value).alias("_v"), part)

    def held(some: DataFrame) -> DataFrame:
        """The values inside each bracket."""
        # Each bracket is repeated for every part, so a shuffle join splits even the largest group.
        spread = some.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        return values.join(spread, [*by, "_part"]).filter(F.col("_v").between(F.col("_lo"), F.col("_hi")))

    too_many = (F.col("_size") > max_values) & (F.col("_lo") < F.col("_hi"))
    narrow, passes = [brackets.filter(~too_many)], 0
    while not (wide := brackets.filter(too_many)).isEmpty():
        # Halved, since the width of a bracket may exceed the largest number.
        share = (F.col("_v") / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
        counted = held(wide).groupBy(*by, "_i", "_k", F.floor(share * bin_count("_size", max_values, bins)).alias("_bin")).agg(
            F.count(F.lit(1)).alias("_size"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
        )
        upto = F.sum("_size").over(Window.partitionBy(*by, "_i").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0))
        before = counted.withColumn("_before", upto - F.col("_size"))
        holding = before.filter((F.col("_k") >= F.col("_before")) & (F.col("_k") < F.col("_before") + F.col("_size")))
        passes += 1
        brackets = materialize(holding.select(*by, "_i", (F.col("_k") - F.col("_before")).alias("_k"), "_lo", "_hi", "_size"), f"{folder}/narrowed{passes}")
        narrow.append(brackets.filter(~too_many))

    last = reduce(DataFrame.union, narrow)
    single = last.filter("_lo = _hi").select(*by, "_i", F.col("_lo").alias("_x"))
    ranked = held(last.filter("_lo < _hi")).groupBy(*by, "_i", "_k").agg(F.array_sort(F.collect_list("_v")).alias("_sorted"))
    found = single.union(ranked.select(*by, "_i", F.get("_sorted", F.col("_k").cast("int")).alias("_x")))
    ends = found.groupBy(*by).agg(*(F.max(F.when(F.col("_i") == i, F.col("_x"))).alias(f"_x{i}") for i in range(2 * len(probs))))

    def percentile(i: int, p: float) -> F.Column:
        low, high = F.col(f"_x{2 * i}"), F.col(f"_x{2 * i + 1}")
        place = (F.col("n") - 1) * F.lit(float(p))
        exact = low + (place - F.floor(place)) * (high - low)
        return F.coalesce(exact, F.raise_error(F.lit("values changed while their percentiles were worked out")).cast("double"))

    return groups.join(ends, by, "left").select(*by, "n", *(percentile(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names, strict=True))), *extra)
