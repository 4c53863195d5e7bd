"""Shards of nearly equal size that never split a group of equal texts.

Groups are packed by best fit in decreasing order: the largest first, each
into the shard with the least room that still holds it. Groups above a
thousandth of a shard are packed one by one; smaller ones are first gathered
by hash into a fixed number of bundles per shard. So the list that is packed
depends on the number of shards and not on the number of documents. With a
given capacity, groups are first dealt by hash into lots of about ``LOT``
shards, and the lots are packed side by side.

Null texts count as empty. A group larger than a shard gets one of its own.
Repeated rows are each placed. An empty table gives an empty result.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

SINGLE_SHARE = 1000
BUNDLES = 512
LOT = 64
SLOT_BLOCK = 1_000_000


class RoomTree:
    """Shards by remaining room, in a randomly balanced search tree."""

    def __init__(self) -> None:
        self._root = None
        self._random = random.Random(5)

    def add(self, room: int, shard: int) -> None:
        below, above = self._split(self._root, (room, shard))
        self._root = self._merge(self._merge(below, [(room, shard), self._random.random(), None, None]), above)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the ``(room, shard)`` with the least room of at least ``size``."""
        below, above = self._split(self._root, (size, -1))
        if above is None:
            self._root = below
            return None
        least = above
        while least[2] is not None:
            least = least[2]
        _, rest = self._split(above, (least[0][0], least[0][1] + 1))
        self._root = self._merge(below, rest)
        return least[0]

    def _split(self, node, key):
        """Two trees: entries below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return [low[0], low[1], low[2], self._merge(low[3], high)]
        return [high[0], high[1], self._merge(low, high[2]), high[3]]


def pack(sizes: list[int], capacity: int, most: int | None = None) -> list[int] | None:
    """Shard of each size, by best fit decreasing; None if over ``most`` shards are needed."""
    tree, shards, placed = RoomTree(), 0, [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        spot = tree.take_tightest(sizes[at])
        if spot is None:
            if shards == most:
                return None
            spot, shards = (max(capacity, sizes[at]), shards), shards + 1
        placed[at] = spot[1]
        tree.add(spot[0] - sizes[at], spot[1])
    return placed


def pack_evenly(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size with the smallest capacity at which ``shards`` are enough."""
    low = max(1, -(-sum(sizes) // shards))
    high = low + max(sizes, default=0)
    best = pack(sizes, high, shards)
    while low < high:
        middle = (low + high) // 2
        found = pack(sizes, middle, shards)
        if found is None:
            low = middle + 1
        else:
            best, high = found, middle
    return pack(sizes, low, shards) or best


def _wrapped(docs: DataFrame) -> Column:
    """All columns as one, so that no name can clash with those added here."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def _measured(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return docs.select(
        _wrapped(docs),
        (F.octet_length(text).cast("long") + 1).alias("_size"),
        F.crc32(text.cast("binary")).alias("_crc"),
        F.xxhash64(text).alias("_hash"),
    )


def plan_shards(measured: DataFrame, shards: int | None, capacity: int | None) -> tuple[DataFrame, int]:
    """Rows ``(_single, _part, shard)`` that say where each large group and each bundle goes; the number of bundles."""
    groups = measured.groupBy("_hash", "_crc", "_size").agg(F.sum("_size").alias("bytes"))
    total = measured.agg(F.sum("_size")).first()[0] or 0
    count = shards or max(1, -(-total // capacity))
    lots = 1 if shards else -(-count // LOT)
    large = F.col("bytes") > total // (count * SINGLE_SHARE)
    parts = groups.select(
        large.alias("_single"),
        F.when(large, F.col("_hash")).otherwise(F.pmod("_hash", F.lit(count * BUNDLES))).alias("_part"),
        "bytes",
    )
    sums = parts.groupBy("_single", "_part").agg(F.sum("bytes").alias("bytes"))

    def pack_lot(lot: pd.DataFrame) -> pd.DataFrame:
        lot = lot.sort_values(["_single", "_part"], ignore_index=True)
        sizes = lot["bytes"].tolist()
        placed = pack_evenly(sizes, shards) if shards else pack(sizes, capacity)
        return lot[["_lot", "_single", "_part"]].assign(_own=placed)

    folder = run_dir(measured.sparkSession, "shard-plan")
    lot = F.pmod(F.xxhash64("_part"), F.lit(lots)).alias("_lot")
    packed = sums.select("*", lot).groupBy("_lot").applyInPandas(pack_lot, "_lot long, _single boolean, _part long, _own int")
    packed = materialize(packed, f"{folder}/packed")
    # Shards are numbered through, lot after lot.
    used = packed.groupBy("_lot").agg((F.max("_own") + 1).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1))
    numbered = packed.join(used.select("_lot", F.coalesce(before, F.lit(0)).alias("_before")), "_lot")
    plan = numbered.select("_single", "_part", (F.col("_own") + F.col("_before")).cast("int").alias("shard"))
    return materialize(plan, f"{folder}/plan"), count * BUNDLES


def assign_shards(docs: DataFrame, text_col: str = "text", shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``docs`` with a ``shard``: a fixed number of ``shards``, or as few as hold ``capacity`` bytes each."""
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    names = [c for c in docs.columns if c != "shard"]
    measured = _measured(docs.select(*[F.col(f"`{c}`") for c in names]), text_col)
    plan, bundles = plan_shards(measured.select("_hash", "_crc", "_size"), shards, capacity)
    single = plan.filter("_single").select(F.col("_part").alias("_hash"), F.col("shard").alias("_own"))
    bundled = plan.filter("not _single").select(F.col("_part").alias("_bundle"), F.col("shard").alias("_shared"))
    placed = (
        measured.withColumn("_bundle", F.pmod("_hash", F.lit(bundles))).join(single, "_hash", "left").join(bundled, "_bundle", "left")
    )
    return placed.select(*[F.col("row")[c].alias(c) for c in names], F.coalesce("_own", "_shared").alias("shard"))


def with_slots(placed: DataFrame, id_col: str) -> DataFrame:
    """Adds ``slot``: 0, 1, 2, ... within each shard, numbered block by block."""
    blocks = placed.count() // SLOT_BLOCK + 16
    names = [c for c in placed.columns if c != "slot"]
    id_column = F.col(f"`{id_col}`")
    rows = placed.select(_wrapped(placed), "shard", id_column.alias("_id"), F.pmod(F.xxhash64(id_column), F.lit(blocks)).alias("_block"))
    counts = rows.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("shard", "_block", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_id")) - 1
    return (
        rows.withColumn("_at", number)
        .join(offsets, ["shard", "_block"])
        .select(*[F.col("row")[c].alias(c) for c in names], (F.col("_at") + F.col("_before")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of every document, in eight shards of nearly equal bytes."""
    docs = _measured(read_table(spark, data_dir, "documents").select("doc_id", "text"), "text")
    sized = docs.select("row.doc_id", "row.text", F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"))
    placed = materialize(assign_shards(sized, shards=8).drop("text"), run_dir(spark, "shards"))
    return with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
