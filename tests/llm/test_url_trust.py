"""URL rules and the spread of trust over links, on small made-up pages."""

from __future__ import annotations

import pytest

from polarframe.llm import url_trust

RULES = (("good.net", "/", False), ("bad.net", "/", True), ("good.net", "/ads", True), ("x.good.net", "/", True))


def page(*links):
    return "<p>made-up page</p>" + "".join(f'<A class=b HREF={q}{link}{q}>x</A>' for link, q in zip(links, "\"'\"'\"", strict=False))


# Made up for the tests: odd addresses, links in every form, null and empty pages, repeated rows.
PAGES = [
    (1, "https://Good.NET/a?b", page("http://friend.net/x", "//Second.net", "/inside", "https://good.net/self")),
    (2, "https://good.net/ads/1", ""),
    (3, "http://y.x.good.net/", None),
    (4, "http://friend.net", page("https://far.net?x", "https://far.net/y")),
    (5, "http://far.net/p#q", "no links"),
    (6, "ftp://spam.net/z", page("http://bad.net/", "http://friend.net/")),
    (7, "http://bad.net/shop", page("http://good.net/")),
    (8, "http://lonely.net/", "<a href='mailto:x@bad.net'>"),
    (9, None, page("http://bad.net/")),
    (10, "no address", None),
    (11, "http://second.net/://x", page("http://spam.net/")),
    (11, "http://second.net/://x", page("http://spam.net/")),
    (None, "http://notgood.net/", None),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' host", "1 trust", "'r' rule")


def test_rules_and_addresses(table, monkeypatch):
    monkeypatch.setattr(url_trust, "TOLERANCE", 0.1)
    found = {r["page_id"]: r for r in url_trust.judge_urls(table, RULES).collect()}
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(1, 12)] == [
        ("good.net", "/a", "good.net/"), ("good.net", "/ads/1", "good.net/ads"), ("y.x.good.net", "/", "x.good.net/"),
        ("friend.net", "", None), ("far.net", "/p", None), ("spam.net", "/z", None), ("bad.net", "/shop", "bad.net/"),
        ("lonely.net", "/", None), ("", "", None), ("", "", None), ("second.net", "/://x", None),
    ]
    blocked = {i for i, r in found.items() if r["verdict"] == "block"}
    # The spam host links to a blocked one, and the second host to the spam host.
    assert blocked == {2, 3, 6, 7, 11} and found[None]["verdict"] == "allow"
    assert len(found) == len(PAGES) - 1


@pytest.mark.parametrize("links_in_task", [1, 1_000_000])
def test_amounts(table, links_in_task, monkeypatch):
    """Equal to adding up all walks by repeated multiplication."""
    monkeypatch.setattr(url_trust, "LINKS_IN_TASK", links_in_task)
    monkeypatch.setattr(url_trust, "TOLERANCE", 0.01)
    links = {
        ("good.net", "friend.net"): 1, ("good.net", "second.net"): 1, ("friend.net", "far.net"): 1, ("spam.net", "bad.net"): 1,
        ("spam.net", "friend.net"): 1, ("bad.net", "good.net"): 1, ("second.net", "spam.net"): 2,
    }

    def spread(seed, ways):
        total, flow = dict(seed), seed
        for _ in range(300):
            after = {}
            for (a, b), n in ways.items():
                out = sum(m for (c, _), m in ways.items() if c == a)
                after[b] = after.get(b, 0) + 0.85 * flow.get(a, 0) * n / out
            flow = after
            total = {h: total.get(h, 0) + flow.get(h, 0) for h in {*total, *flow}}
        return total

    trust = spread({"good.net": 1}, links)
    distrust = spread({"good.net": 1, "y.x.good.net": 1, "bad.net": 1}, {(b, a): n for (a, b), n in links.items()})
    for row in url_trust.judge_urls(table, RULES).collect():
        assert row["trust"] == pytest.approx(trust.get(row["host"], 0), abs=0.1)
        assert row["distrust"] == pytest.approx(distrust.get(row["host"], 0), abs=0.1)


def test_no_pages(table):
    assert url_trust.judge_urls(table.filter("false")).count() == 0
