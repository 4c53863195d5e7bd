"""Dataset manifests against trees built level by level, on small made-up rows."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from polarframe.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climbed(leaves):
    """Root of a tree, and for each leaf the siblings on its way up."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            siblings[i] += [n for j, n in enumerate(leaves[start : start + 3], start) if j != place]
            at[i] = place // 3
        leaves = [digest(*leaves[i : i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], siblings


# Made up for the tests: null fields, empty and long texts, repeated ids and rows, a group of a single row.
def made_rows(count):
    rng = random.Random(count)
    rows = [
        (rng.randint(0, 3 * count), rng.choice(["a", "a", "a", "é", "b"]), rng.choice([None, "en"]), i, rng.choice(["", "x\ny", "\n\n", "z" * 5000, None]))
        for i in range(count)
    ]
    odd = [(None, None, None, None, None), (5, "", "en", 1, "a\nb"), (6, "a", "en", 1, "same"), (6, "a", "en", 1, "same")]
    return rows + odd


@pytest.mark.parametrize("levels, count", [(7, 60), (1, 200), (2, 333)])
def test_proofs(spark, levels, count):
    rows = made_rows(count)
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    table = table.selectExpr("*", "1 place", "'x' digest", "replace(text, '\n', '') arrived").repartition(6)
    found = manifest.audit(table, {"text": "arrived"}, block_levels=levels).withColumn("siblings", manifest.proof_digest("proof")).collect()

    key = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted((r for r in rows if r[1] == g), key=key) for g in groups]
    tops = [climbed([leaf(r) for r in tree]) for tree in trees]
    root, above = climbed([t[0] for t in tops])
    expected = []
    for tree, (subroot, siblings), more in zip(trees, tops, above, strict=True):
        for row, own in zip(tree, siblings, strict=True):
            unchanged = "\n" not in (row[4] or "")
            expected.append((row[0], leaf(row), subroot, root, digest(*own, *more), unchanged))
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["siblings"], r["verified"]) for r in found]
    order = lambda r: tuple(map(str, r))
    assert sorted(got, key=order) == sorted(expected, key=order)
    assert all((r["folded_root"] == root) == r["verified"] for r in found)


def test_one_row_and_none(spark):
    table = spark.createDataFrame([(1, "a", "en", 1, "x")], "doc_id long, source string, lang string, n_chars int, text string")
    row = manifest.audit(table).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["proof"] == [] and row["verified"]
    assert manifest.audit(table.filter(F.lit(False))).count() == 0


def test_partitions_fetch_only_what_they_lack():
    assert manifest.needed_nodes(0, 8, 9) == []
    assert manifest.needed_nodes(4, 4, 9) == [(0, 3), (0, 5), (1, 0), (1, 2)]
    assert manifest.needed_nodes(3, 7, 10) == [(0, 8), (1, 0), (2, 1)]
