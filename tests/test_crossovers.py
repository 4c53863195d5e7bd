"""Track crossings against a comparison of every link with every other. Small rows are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from polarframe.operators import crossovers
from polarframe.session import run_dir

COLUMNS = ["granule_id", "beam", "grp", "seq", "product", "quality", "cycle", "lon", "lat", "h", "delta_time"]
SCHEMA = "granule_id string, beam string, grp string, seq long, product string, quality int, cycle int, lon double, lat double, h double, delta_time double"


def links_of(rows):
    """Per cycle and direction: name, ends as (lon, lat, h, time)."""
    tracks = defaultdict(dict)
    for r in rows:
        place = [r[c] for c in ("lon", "lat", "h", "delta_time")]
        if r["product"] == "ATL06" and r["quality"] == 0 and all(v is not None and not math.isnan(v) for v in place) and abs(place[2]) < 1e38:
            tracks[r["cycle"], r["granule_id"], r["beam"], r["grp"]][r["seq"]] = place
    found = defaultdict(list)
    for (cycle, granule, beam, _), track in tracks.items():
        order = sorted(track)
        for a, b in zip(order, order[1:]):
            p, q = track[a], list(track[b])
            if b - a <= 5 and p[1] != q[1]:
                if abs(q[0] - p[0]) > 180:
                    q[0] += 360 if q[0] < p[0] else -360
                found[cycle, q[1] > p[1]].append((granule, beam, p, q))
    return found


def brute_force(rows):
    links, best = links_of(rows), {}
    for (cycle, up), ascending in links.items():
        # Descending links by latitude band, so that the comparison of all pairs stays short.
        bands = defaultdict(list)
        for link in links.get((cycle, False), ()) if up else ():
            for band in range(math.floor(link[3][1] * 100), math.floor(link[2][1] * 100) + 1):
                bands[band].append(link)
        for granule, beam, p, q in ascending if up else ():
            near = {id(x): x for band in range(math.floor(p[1] * 100), math.floor(q[1] * 100) + 1) for x in bands[band]}
            for other, other_beam, r, s in near.values():
                turn = 360 * round((p[0] - r[0]) / 360)
                if granule == other or abs(p[0] - r[0] - turn) > 1:
                    continue
                a, b = (q[0] - p[0], q[1] - p[1]), (s[0] - r[0], s[1] - r[1])
                across = a[0] * b[1] - a[1] * b[0]
                if across == 0:
                    continue
                d = (r[0] + turn - p[0], r[1] - p[1])
                t, u = (d[0] * b[1] - d[1] * b[0]) / across, (d[0] * a[1] - d[1] * a[0]) / across
                if -1e-12 <= t <= 1 + 1e-12 and -1e-12 <= u <= 1 + 1e-12:
                    key, lat = (granule, beam, other, other_beam), p[1] + t * a[1]
                    if key not in best or lat < best[key][2]:
                        high, low = p[2] + t * (q[2] - p[2]), r[2] + u * (s[2] - r[2])
                        lon = (p[0] + t * a[0] + 180) % 360 - 180
                        best[key] = (cycle, lon, lat, high, low, high - low, p[3] + t * (q[3] - p[3]) - r[3] - u * (s[3] - r[3]))
    return best


def track(granule, places, cycle=3, first=0, gap=1):
    return [(granule, "gt1l", "g", first + i * gap, "ATL06", 0, cycle, float(x), float(y), float(h), float(t)) for i, (x, y, h, t) in enumerate(places)]


CASES = {
    "plain": (track("up", [(0, 0, 10, 0), (0.02, 0.02, 12, 2)]), track("down", [(0, 0.02, 1, 5), (0.02, 0, 3, 7)]), (0.01, 0.01, 11, 2, 9, -5)),
    "date line": (track("up", [(179.99, 0, 0, 0), (-179.99, 0.02, 0, 0)]), track("down", [(-179.99, 0, 4, 0), (179.99, -0.02, 4, 0)]), None),
    "across the date line": (track("up", [(179.99, 0, 0, 0), (-179.99, 0.02, 0, 0)]), track("down", [(-179.995, 0.02, 4, 0), (-179.995, 0, 4, 0)]), (-179.995, 0.015, 0, 4, -4, 0)),
    "shared end": (track("up", [(1, 1, 5, 0), (1.01, 1.01, 7, 0)]), track("down", [(1.01, 1.01, 1, 0), (1.02, 1, 1, 0)]), (1.01, 1.01, 7, 1, 6, 0)),
    "one line": (track("up", [(1, 1, 0, 0), (1.02, 1.02, 2, 0)]), track("down", [(1.03, 1.03, 3, 0), (1.01, 1.01, 1, 0)]), (1.01, 1.01, 1, 1, 0, 0)),
    "block border": (track("up", [(0, 0, 0, 0), (0.02, 0.02, 0, 0)], first=65534, gap=5), track("down", [(0, 0.02, 0, 0), (0.02, 0, 0, 0)]), (0.01, 0.01, 0, 0, 0, 0)),
    "gap too wide": (track("up", [(0, 0, 0, 0), (0.02, 0.02, 0, 0)], gap=6), track("down", [(0, 0.02, 0, 0), (0.02, 0, 0, 0)]), None),
    "other cycle": (track("up", [(0, 0, 0, 0), (0.02, 0.02, 0, 0)], cycle=4), track("down", [(0, 0.02, 0, 0), (0.02, 0, 0, 0)]), None),
}


def test_single_crossings(spark, monkeypatch):
    """Each case in a cycle of its own, with every crossing cell dealt over several tasks."""
    monkeypatch.setattr(crossovers, "LINKS_IN_TASK", 0.4)
    rows, expected = [], {}
    for n, (up, down, values) in enumerate(CASES.values()):
        rows += [(f"{r[0]}{n}", *r[1:6], 10 * n + r[6], *r[7:]) for r in (*up, *down, *up)]
        if values:
            expected[f"up{n}"] = pytest.approx(values, abs=1e-9)
    found = crossovers.crossover_differences(spark.createDataFrame(rows, SCHEMA), run_dir(spark, "test")).collect()
    assert {r.granule_asc: tuple(r)[5:] for r in found} == expected and len(found) == len(expected)
