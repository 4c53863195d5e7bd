"""Row positions inside very large groups without a single-task window.

A plain ``row_number().over(partitionBy(group))`` sends a whole group to one
task. Measurement groups are not bounded: one photon granule can hold a tenth
of all rows. Here the ordered key is cut into blocks of at most ``block``
consecutive values; positions are numbered per block (bounded work per task)
and shifted by the number of rows in earlier blocks of the same group, which
come from a small per-block count table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 18


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    out: str = "pos",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add the zero-based position of each row in its group, in ``order_cols`` order.

    The last order column must be integral (an array position such as
    ``seq``); rows must be unique on group and order columns. Earlier order
    columns (for example a beam name) stay whole inside the block key.
    """
    if not order_cols:
        raise ValueError("give at least one order column")
    group_cols, order_cols = list(group_cols), list(order_cols)
    prefix, last = order_cols[:-1], order_cols[-1]
    keyed = df.withColumn("_blk", F.floor(F.col(last) / F.lit(block)))
    block_key = [*group_cols, *prefix, "_blk"]

    counts = keyed.groupBy(*block_key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (
        Window.partitionBy(*group_cols)
        .orderBy(*[F.col(c) for c in prefix], F.col("_blk"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")

    local = Window.partitionBy(*block_key).orderBy(*[F.col(c) for c in order_cols])
    numbered = keyed.withColumn("_r", F.row_number().over(local) - 1)
    return (
        numbered.join(counts, block_key, "inner")
        .withColumn(out, (F.col("_before") + F.col("_r")).cast("bigint"))
        .drop("_blk", "_r", "_before")
    )
