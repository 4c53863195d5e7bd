"""URL filter: allow and block rules, and for all other pages what the links between hosts say.

A rule names a host, with all its subdomains, and the start of a path. Pages
that no rule fits are judged by their host. Trust starts at hosts with allowed
pages and follows their links, since good sites seldom link to bad ones.
Distrust starts at hosts with blocked pages and runs against the links, since
sites that link to bad ones are seldom good. Each step passes on ``DAMPING`` of
what arrived, split over a host's links (personalised PageRank), until hardly
anything is on its way. A host is blocked where distrust makes up more than
``MAX_DISTRUST`` of what reached it; hosts that nothing reached are allowed.

Addresses that are null or lack ``://`` have an empty host and path and no
links. Null and empty pages have no links. Links within a host don't count, and
a page counts once for each host that it links to. Repeated rows count each
time and are all returned. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

# Host, start of the path, and whether pages there are blocked.
RULES = (
    ("org", "/", False),
    ("example.org", "/es/", True),
    ("example.org", "/en/1", True),
    ("com", "/fr/", False),
    ("com", "/de/", True),
)

DAMPING = 0.85
# Share of the first trust and distrust that may be left on its way at the end.
TOLERANCE = 1e-4
MAX_DISTRUST = 0.5
# Linked hosts that one task handles for one host.
LINKS_IN_TASK = 1_000_000

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a(?:rea)?\s[^>]*?\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def with_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Adds ``host``, in lower case, and ``path``."""
    url = F.coalesce(F.col(f"`{url_col}`"), F.lit(""))
    return pages.withColumns({"host": _lower(F.regexp_extract(url, ADDRESS, 1)), "path": F.regexp_extract(url, ADDRESS, 2)})


def fitting_rule(rules: Sequence[tuple[str, str, bool]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and ``blocks``; null without one."""
    fits = [
        F.when(
            ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(blocks).alias("blocks")),
        )
        for host, path, blocks in sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, blocks: boolean>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Rows ``(source, target, pages)`` from pages with ``host`` and the ``targets`` they link to."""
    links = pages.select(F.col("host").alias("source"), F.explode("targets").alias("target"))
    return links.filter("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def _directed(links: DataFrame, kind: str, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Links as ``(kind, start, end, pages)``, and for each start the sum of its pages and its number of ends."""
    rows = links.select(F.lit(kind).alias("kind"), F.col(start).alias("start"), F.col(end).alias("end"), "pages")
    return rows, rows.groupBy("kind", "start").agg(F.sum("pages").alias("all"), F.count("*").alias("ends"))


def propagated(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """Rows ``(host, trust, distrust)`` from ``links`` and the ``seeds`` ``(host, trust, distrust)``."""
    forward, backward = _directed(links, "trust", "source", "target"), _directed(links, "distrust", "target", "source")
    starts = forward[1].union(backward[1]).withColumn("tasks", F.ceil(F.col("ends") / LINKS_IN_TASK).cast("int"))
    starts = materialize(starts, f"{folder}/starts")
    # A host with very many links is dealt over several tasks; every link knows how many its end needs.
    ends = starts.select("kind", F.col("start").alias("end"), F.col("tasks").alias("next_tasks"))
    ways = forward[0].union(backward[0]).join(starts, ["kind", "start"]).join(ends, ["kind", "end"], "left")
    ways = ways.select(
        "kind", "start", F.pmod(F.xxhash64("end"), "tasks").cast("int").alias("task"),
        "end", (F.col("pages") / F.col("all")).alias("share"), F.coalesce("next_tasks", F.lit(0)).alias("next_tasks"),
    )
    ways = materialize(ways, f"{folder}/ways")

    seed = seeds.select("host", F.expr("stack(2, 'trust', cast(trust as double), 'distrust', cast(distrust as double)) as (kind, amount)"))
    seed = seed.filter("amount > 0").join(starts.select("kind", F.col("start").alias("host"), "tasks"), ["kind", "host"], "left")
    flow = materialize(seed.select("kind", "host", "amount", F.coalesce("tasks", F.lit(0)).alias("tasks")), f"{folder}/flow0")
    flows = [flow]
    first = left = flow.agg(F.sum("amount")).first()[0] or 0.0
    while left > TOLERANCE * first:
        # Hosts without links keep what they have.
        spread = flow.filter("tasks > 0").select("kind", F.col("host").alias("start"), "amount", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
        passed = spread.join(ways, ["kind", "start", "task"]).groupBy("kind", F.col("end").alias("host"))
        passed = passed.agg(F.sum(DAMPING * F.col("amount") * F.col("share")).alias("amount"), F.max("next_tasks").alias("tasks"))
        flow = materialize(passed, f"{folder}/flow{len(flows)}")
        flows.append(flow)
        left = flow.agg(F.sum("amount")).first()[0] or 0.0
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("amount")).otherwise(0.0)).alias(kind)
    return reduce(DataFrame.union, flows).groupBy("host").agg(total("trust"), total("distrust"))


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, bool]] = RULES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per page: ``id_col``, ``host``, ``path``, the ``rule`` that fits, ``verdict``, and its host's ``trust`` and ``distrust``.

    Trust and distrust are counted in allowed and blocked pages.
    """
    folder = run_dir(pages.sparkSession, "url_trust")
    named = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html"))
    judged = with_address(named).withColumn("fit", fitting_rule(rules))
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK), 1), _lower))
    linking = materialize(judged.select("host", F.col("fit.blocks").alias("blocks"), targets.alias("targets")), f"{folder}/linking")
    seeds = linking.filter("host <> ''").groupBy("host").agg(F.count_if(~F.col("blocks")).alias("trust"), F.count_if("blocks").alias("distrust"))
    hosts = propagated(host_links(linking), seeds, folder)

    found = judged.drop("url", "html").join(hosts, "host", "left").fillna(0.0, ["trust", "distrust"])
    doubted = F.col("distrust") > MAX_DISTRUST * (F.col("trust") + F.col("distrust"))
    verdict = F.when(F.coalesce("fit.blocks", doubted), "block").otherwise("allow")
    return found.select(F.col("id").alias(id_col), "host", "path", "fit.rule", verdict.alias("verdict"), "trust", "distrust")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the addresses of all stored pages."""
    return judge_urls(read_table(spark, data_dir, "pages"))
