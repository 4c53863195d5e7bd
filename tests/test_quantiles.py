"""Distributed exact percentiles equal numpy's linear interpolation for groups of any size."""

from __future__ import annotations

import numpy as np
import pytest

from polarframe.operators.quantiles import bin_count, exact_percentiles


@pytest.mark.parametrize(("max_values", "bins"), [(100, 10), (1000, 65_536), (1, 3)])
def test_exact_percentiles_match_numpy(spark, max_values, bins):
    rng = np.random.default_rng(7)
    data = []
    # Made-up groups: single value, two values, many ties, far outliers, and a large group.
    for g, vals in (("one", [3.5]), ("two", [1.0, 2.0]), ("ties", [5.0] * 40 + [6.0] * 3), ("far", [-1.7e308, 1.7e308, 1e-300, 2e-300, 0.0] + [1.0] * 30),
                    ("big", rng.normal(0, 50, 60000).round(1).tolist())):
        data += [(g, float(x)) for x in vals]
    data.append(("big", None))
    df = spark.createDataFrame(data, "g string, v double")
    probs = [0.0, 0.02, 0.25, 0.5, 0.75, 0.98, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, names, max_values=max_values, bins=bins).collect()}
    assert len(got) == 5
    for g in ("one", "two", "ties", "far", "big"):
        vals = np.array([x for k, x in data if k == g and x is not None])
        want = np.percentile(vals, [p * 100 for p in probs])
        assert got[g].n == len(vals)
        assert [getattr(got[g], nm) for nm in names] == pytest.approx(list(want), rel=1e-12, abs=1e-9)


def test_few_values_are_counted_in_few_bins(spark):
    """Each bin is a row to shuffle, so a bracket has far fewer bins than values until their number reaches the limit."""
    sizes = spark.createDataFrame([(10_001,), (1_000_000,), (10**10,)], "size long")
    assert [r.n for r in sizes.select(bin_count("size", 10_000, 65_536).alias("n")).collect()] == [33, 3200, 65_536]
