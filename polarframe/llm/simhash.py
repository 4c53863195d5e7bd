"""Near-duplicate documents by 64-bit fingerprints and pivot distance tables.

A fingerprint holds the majority bits of the hashes of a text's word shingles.
Two documents are linked when their fingerprints differ in at most
``max_bits`` bits; linked documents form components.

The pivots are the fingerprints within ``max_bits / 2`` bits of any document's
fingerprint, and the distance table lists each fingerprint beside the pivots
near it. Two fingerprints within ``max_bits`` of each other always share such
a pivot, so looking at one pivot at a time loses no link, and a pivot has a
fixed number of possible neighbours however many documents there are. Each
candidate pair is then held against a second table, the distances to a fixed
set of far pivots: no coordinate may differ by more than ``max_bits``. An exact
bit count decides about the survivors.

Null and empty texts have no words and fingerprint zero, linked like any
other. Repeated rows count once for linking and are all returned. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.llm.components import connected_components
from polarframe.session import materialize, read_table, run_dir

HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LANES = np.uint64(0x0101010101010101)


def _signed(value: int) -> int:
    """An unsigned 64-bit value as Spark's signed long."""
    return value - (1 << 64) if value >> 63 else value


# Far pivots: alternating runs of 1, 2, 4, 8, 16 and 32 equal bits.
FAR_PIVOTS = [_signed(sum(1 << bit for bit in range(64) if bit // run % 2)) for run in (1, 2, 4, 8, 16, 32)]


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return _majority(np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: 1 - shingle].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    return _majority(np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64))


def _majority(hashes: np.ndarray) -> int:
    """Bits set in over half of the hashes."""
    # Bit j of each byte is counted in byte lanes, 255 hashes at a time, so that no lane overflows.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    blocks = padded.reshape(-1, 255)
    result = 0
    for j in range(8):
        lanes = ((blocks >> np.uint64(j)) & LANES).sum(axis=1, dtype=np.uint64)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            result |= 1 << (8 * int(byte) + j)
    return result


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Rows ``(id_col, fp)``, the fingerprint as a signed long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"id {kind}, fp long").withColumnRenamed("id", id_col)


def near_pivots(fp: Column, radius: int) -> Column:
    """All fingerprints within ``radius`` bits of ``fp``."""
    masks = [0]
    for flips in range(1, radius + 1):
        masks += [sum(1 << bit for bit in chosen) for chosen in combinations(range(64), flips)]
    return F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda mask: fp.bitwiseXOR(mask))


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that join all fingerprints (column ``fp``) within ``max_bits`` bits.

    ``max_bits`` must be even. The members of a pivot lie within ``max_bits``
    of each other, so linking each to the smallest joins them all without
    listing every pair.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    # Few rows of one number each grow into many, so they are spread over all tasks first.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fingerprints.select("fp").distinct().repartition(tasks, "fp")
    table = spread.select("fp", F.explode(near_pivots(F.col("fp"), max_bits // 2)).alias("pivot"))
    members = table.groupBy("pivot").agg(F.min("fp").alias("a"), F.collect_set("fp").alias("near")).filter(F.size("near") > 1)
    pairs = members.select("a", F.explode("near").alias("b")).filter("a <> b")
    apart = [F.abs(F.bit_count(F.col("a").bitwiseXOR(p)) - F.bit_count(F.col("b").bitwiseXOR(p))) for p in FAR_PIVOTS]
    return pairs.filter(F.greatest(*apart) <= max_bits).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """Rows ``(id_col, fp, component_id)``: the smallest id reachable over links, itself included."""
    folder = run_dir(docs.sparkSession, "simhash")
    prints = materialize(with_fingerprints(docs, id_col, text_col, shingle), f"{folder}/fingerprints")
    firsts = prints.groupBy("fp").agg(F.min(id_col).alias("first"))
    roots = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fp")
    grouped = materialize(
        firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")), f"{folder}/groups"
    )
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fp", "component_id"), "fp").select(id_col, "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, columns unchanged.

    It is one with the smallest id, null before all others. Rows may share an
    id: its smallest text hash decides between different texts, and of rows
    with the same id and text any one stays.
    """
    key = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(F.col(f"`{text_col}`")).alias("version"))
    rows = docs.select(key.alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = near_duplicates(rows.select("key", F.col("row")[text_col].alias("text")), "key", "text")
    groups = groups.groupBy("key").agg(F.first("component_id").alias("kept"), F.count("*").alias("n"))
    stored = materialize(groups.filter("key <> kept or n > 1"), run_dir(docs.sparkSession, "copies"))
    distinct = rows.join(stored.select("key"), "key", "left_anti").select("row")
    # Rows repeated under one id are the only ones that must meet to leave one.
    repeated = rows.join(stored.filter("key = kept").select("key"), "key", "left_semi")
    left = distinct.unionByName(repeated.groupBy("key").agg(F.first("row").alias("row")).select("row"))
    return left.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
