"""Merkle manifest of a dataset, and checks of single rows against its root.

Each row is a leaf: the SHA-256 of its fields. The leaves of a group (a source)
in order of their ids form a tree in which ``WIDTH`` neighbours have one
parent; the roots of all groups form the top tree, whose root stands for the
whole dataset. A row is proven by the digests of its siblings from the leaf up.

Trees are built in blocks of neighbours, several levels at a time, so that only
the roots of blocks and what lies above them are stored. For the proofs the
leaves are cut into partitions of several blocks. Each partition works out which
nodes it needs and can't derive from its own leaves (for every level the
siblings at its two edges), fetches their union once, derives the nodes its
leaves share, and writes out the proof of each leaf.

Null fields differ from empty ones. Rows without an id or a group come first
and form leaves like any other; repeated rows are leaves of their own. A tree
with one leaf has that leaf as its root. An empty table has no root and gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarframe.session import materialize, run_dir

WIDTH = 3
# Levels that are built at a time, over 2,187 neighbours.
BLOCK_LEVELS = 7
# Blocks of leaves whose proofs are written at a time.
PARTITION_BLOCKS = 8
# Number of the top tree; the others are numbered from 0.
TOP = -1


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

PROOF = "array<struct<left: string, right: string>>"
NODE_SCHEMA = pa.schema([("tree", pa.int64()), ("level", pa.int32()), ("size", pa.int64()), ("place", pa.int64()), ("digest", pa.string())])
NODES = "tree long, level int, size long, place long, digest string"


def leaf_digest(fields: Sequence[str]) -> Column:
    """SHA-256 of all fields: each its size in bytes, a colon and its text, or a dash where null."""
    texts = [F.col(f"`{f}`").cast("string") for f in fields]
    sized = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(s, F.lit("-")) for s in sized)), 256)


def folded_root(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def in_order(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """The rows, stored, with their zero-based ``place`` in the order of some columns."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    stored = materialize(ranged, folder).withColumn("part", F.shiftright("at", 33))
    before, shifts = 0, []
    # One row per partition.
    for part, count in sorted(stored.groupBy("part").count().collect()):
        shifts.append((part, before - (part << 33)))
        before += count
    shift = rows.sparkSession.createDataFrame(shifts, "part long, shift long")
    return stored.join(F.broadcast(shift), "part").withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


# ---------------------------------------------------------------- trees


def parents(nodes: Sequence[str]) -> list[str]:
    """The level above some neighbours, the first of which starts a run."""
    return [sha256("".join(nodes[i : i + WIDTH]).encode()).hexdigest() for i in range(0, len(nodes), WIDTH)]


def _grown(levels: int):
    """Nodes above one block of neighbours, up to the block's root or that of its tree."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree, level, size, place = (rows.column(c)[0].as_py() for c in ("tree", "level", "size", "place"))
        nodes, found = rows.column("digest").to_pylist(), []
        for up in range(1, levels + 1):
            if size > 1:
                nodes, size, place = parents(nodes), -(-size // WIDTH), place // WIDTH
                found += [(tree, level + up, size, place + i, node) for i, node in enumerate(nodes)]
        # Partitions of leaves derive the nodes inside their blocks; single leaves of the top tree can't.
        kept = found if level or tree == TOP else found[-1:]
        return pa.table([list(c) for c in zip(*kept, strict=True)], NODE_SCHEMA)

    return run


def grown_trees(leaves: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Stored nodes of trees with the leaves ``(tree, size, place, digest)``; ``size`` counts the nodes of a level.

    They are the roots of blocks of leaves and everything above them; in the top
    tree, and where a leaf is its own root, the leaves too.
    """
    spark, level = leaves.sparkSession, 0
    base = leaves.select("tree", F.lit(0).alias("level"), "size", "place", "digest")
    paths = [f"{folder}/leaves"]
    base.filter((F.col("size") == 1) | (F.col("tree") == TOP)).write.parquet(paths[0])
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = base.filter("size > 1").withColumn("block", F.floor(F.col("place") / WIDTH**levels))
        level, largest = level + levels, -(-largest // WIDTH**levels)
        paths.append(f"{folder}/up_to_{level}")
        base = materialize(blocks.groupBy("tree", "block").applyInArrow(_grown(levels), NODES), paths[-1]).filter(F.col("level") == level)
    return spark.read.schema(NODES).parquet(*paths)


# ---------------------------------------------------------------- proofs


def needed_nodes(first: int, last: int, size: int) -> list[tuple[int, int]]:
    """Level and place of the nodes that leaves ``first`` to ``last`` of a tree lack to derive its root."""
    needed, level = [], 0
    while size > 1:
        stop = min(last - last % WIDTH + WIDTH, size)
        needed += [(level, i) for i in (*range(first - first % WIDTH, first), *range(last + 1, stop))]
        first, last, size, level = first // WIDTH, last // WIDTH, -(-size // WIDTH), level + 1
    return needed


def _requests(groups: int):
    """The nodes that each partition of leaves fetches, from its own tree and from the top tree."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (own, part, tree, level, place)
                for own, part, first, last, size in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for tree, nodes in ((own, needed_nodes(first, last, size)), (TOP, needed_nodes(own, own, groups)))
                for level, place in nodes
            ]
            names = ("own", "own_part", "tree", "level", "place")
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return run


def proof_steps(nodes: list[str], first: int, size: int, fetched: Mapping[tuple[int, int], str], above: list) -> tuple[list[list], str]:
    """Proofs of neighbouring leaves from ``first`` on, each a list of (left, right) siblings, and their tree's root.

    ``above`` leads on from that root.
    """
    levels, level = [], 0
    while size > 1:
        start, end = first, first + len(nodes)
        while (level, start - 1) in fetched and start % WIDTH:
            start -= 1
        while (level, end) in fetched and end % WIDTH:
            end += 1
        run = [*(fetched[level, i] for i in range(start, first)), *nodes, *(fetched[level, i] for i in range(first + len(nodes), end))]
        levels.append((first - start, len(nodes), run))
        nodes, first, size, level = parents(run), start // WIDTH, -(-size // WIDTH), level + 1
    root, proofs = nodes[0], [above]
    for skipped, count, run in reversed(levels):
        below = []
        for at in range(skipped, skipped + count):
            left = at - at % WIDTH
            step = ("".join(run[left:at]), "".join(run[at + 1 : left + WIDTH]))
            below.append([step, *proofs[at // WIDTH]])
        proofs = below
    return proofs, root


def _proven(groups: int):
    def run(leaves: pa.Table, nodes: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        own: dict[tuple[int, int], str] = {}
        top: dict[tuple[int, int], str] = {}
        for tree, level, place, digest in zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "place", "digest")), strict=True):
            (top if tree == TOP else own)[level, place] = digest
        digests = leaves.column("digest").to_pylist()
        tree, place, size = (leaves.column(c)[0].as_py() for c in ("tree", "place", "size"))
        _, subroot = proof_steps(digests, place, size, own, [])
        (above,), _ = proof_steps([subroot], tree, groups, top, [])
        proofs, _ = proof_steps(digests, place, size, own, above)
        steps = pa.array(proofs, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
        return pa.table(
            [leaves.column("id"), leaves.column("digest"), leaves.column("received"), pa.array([subroot] * len(proofs)), steps],
            ["id", "leaf", "received_leaf", "subroot", "proof"],
        )

    return run


def audit(
    rows: DataFrame,
    received: Mapping[str, str] | None = None,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
    group_col: str = "source",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Per row its leaf, proof and the roots, and whether the row as received still leads to the root.

    ``received`` names, for fields that may have changed on their way, the
    columns with the values that arrived. ``folded_root`` is worked out from
    those values and the original proof; ``verified`` tells whether it equals ``root``.
    ``proof`` lists, from the leaf up, the digests to the left and right of each node.
    """
    spark = rows.sparkSession
    folder = run_dir(spark, "manifest")
    arrived = [(received or {}).get(f, f) for f in fields]
    hashed = rows.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("own"),
        leaf_digest(fields).alias("digest"), leaf_digest(arrived).alias("received"),
    )
    hashed = materialize(hashed, f"{folder}/leaves")
    placed = in_order(hashed, ["own", "id", "digest", "received"], f"{folder}/ordered")
    sizes = placed.groupBy("own").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = in_order(sizes, ["own"], f"{folder}/groups").withColumnRenamed("place", "tree").withColumnRenamed("own", "name")
    groups = trees.count()
    leaves = placed.join(trees, F.col("own").eqNullSafe(F.col("name"))).withColumn("place", F.col("place") - F.col("first"))
    partition = PARTITION_BLOCKS * WIDTH**block_levels
    leaves = leaves.select("id", "digest", "received", "tree", "size", "place", F.floor(F.col("place") / partition).alias("part"))

    nodes = grown_trees(leaves, f"{folder}/trees", block_levels)
    subroots = nodes.filter("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), F.col("tree").alias("place"), "digest")
    top = grown_trees(subroots, f"{folder}/top", block_levels)
    root = top.filter("size = 1").first()

    parts = leaves.groupBy("tree", "part").agg(F.min("place"), F.max("place"), F.min("size"))
    requests = parts.mapInArrow(_requests(groups), "own long, own_part long, tree long, level int, place long")
    fetched = materialize(requests.join(nodes.union(top), ["tree", "level", "place"]), f"{folder}/fetched")
    schema = f"id {hashed.schema['id'].dataType.simpleString()}, leaf string, received_leaf string, subroot string, proof {PROOF}"
    proven = leaves.groupBy("tree", "part").cogroup(fetched.groupBy("own", "own_part")).applyInArrow(_proven(groups), schema)
    found = proven.withColumns({"root": F.lit(root["digest"] if root else None).cast("string"), "folded_root": folded_root("received_leaf", "proof")})
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("id", id_col)


def proof_digest(proof: str) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda step: F.concat(step["left"], step["right"]))), 256)
