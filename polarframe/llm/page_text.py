"""Main text of web pages, by a style tree of each site.

The pages of a host are merged into one tree: elements with the same tags and
classes from the root down are one node. For each node the tree knows on how
many pages it occurs, how its child elements vary (presentation) and how its
texts vary (content). Both are measured as entropy: a branch that says the same
thing in the same form on every page has an importance near zero and is removed
from each page. Pages of a host with the same text count once, so that many
copies of an article do not make its branch look like a template.

Names settle what statistics cannot: an ``article`` or ``main`` element counts
as important even where a site repeats an article, and elements that are named
as menus, adverts, notices, forms, reader comments and the like count as
unimportant even on a host with a single page.

Null and empty pages give an empty text. Pages without a usable address share
one tree. Repeated rows are treated one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarframe.session import materialize, read_table, run_dir

MIN_PAGES = 5
MIN_IMPORTANCE = 0.3

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.DOTALL
)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose text is never shown as part of a page's text.
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"))
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
LANDMARKS = frozenset(("article", "main"))
ASIDE_TAGS = frozenset("head nav header footer aside form button select menu dialog".split()) | RAW
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer gdpr header masthead menu nav navbar navigation newsletter notice pagination popup promo related "
    "replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# An opening tag ends these open elements, as far up as the nearest of the second set.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ENDS_PARAGRAPH = ({"p"}, {"td", "th", "li", "button"})


class Element:
    """An open element: its place in the style tree and what its names say about it."""

    __slots__ = ("tag", "node", "aside", "landmark", "children")

    def __init__(self, tag: str, names: str, parent: Element | None) -> None:
        above = parent.node if parent else 0
        self.tag = tag
        self.node = xxhash.xxh3_64_intdigest(f"{above} {tag} {names}") >> 1
        self.landmark = tag in LANDMARKS or bool(parent and parent.landmark)
        # A header inside an article holds its title.
        named = tag in ASIDE_TAGS and not (tag == "header" and self.landmark)
        own = tag not in ("html", "body") and any(_is_aside(n) for n in names.split())
        self.aside = named or own or bool(parent and parent.aside)
        self.children: list[str] = []


def _is_aside(name: str) -> bool:
    words = re.findall("[a-z]+", name.lower())
    return bool(words) and words[0] not in ("has", "with", "no", "without") and not ASIDE_NAMES.isdisjoint(words)


def page_blocks(html: str) -> tuple[list[tuple[str, list[Element]]], list[Element]]:
    """The text blocks of a page in order, each with its open elements, and all elements."""
    stack, every, blocks, pieces = [], [], [], []

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append((text, list(stack)))

    def close(tags: set[str], limits: set[str]) -> None:
        for at in range(len(stack) - 1, -1, -1):
            if stack[at].tag in tags:
                flush()
                del stack[at:]
                return
            if stack[at].tag in limits:
                return

    at, size = 0, len(html)
    while at < size:
        match = MARKUP.search(html, at)
        if match is None:
            pieces.append(html[at:])
            break
        pieces.append(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag = match[2].lower()
        if tag == "br":
            pieces.append(" ")
        elif match[1]:
            if any(e.tag == tag for e in stack):
                if tag not in INLINE:
                    flush()
                while stack.pop().tag != tag:
                    pass
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
            close_at = html.find(">", end.start()) if end else -1
            at = close_at + 1 if close_at >= 0 else size
        elif tag not in VOID:
            if tag not in INLINE:
                flush()
                close(*CLOSES.get(tag, ENDS_PARAGRAPH))
            names = " ".join(sorted(" ".join(a or b or c for _, a, b, c in NAMED.findall(match[3])).split()))
            if stack:
                stack[-1].children.append(tag)
            stack.append(Element(tag, names, stack[-1] if stack else None))
            every.append(stack[-1])
        elif tag == "hr":
            flush()
    flush()
    return blocks, every


def _styles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a hash of its text and, for each node of the style tree, one form and one text, as hashes."""
    digest = lambda text: xxhash.xxh3_64_intdigest(text) >> 1
    for batch in batches:
        rows: dict[str, list] = {"host": [], "page": [], "nodes": []}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            blocks, every = page_blocks(html or "")
            texts: dict[int, list[str]] = {e.node: [] for e in every}
            forms: dict[int, list[str]] = {e.node: [] for e in every}
            for element in every:
                forms[element.node] += [*dict.fromkeys(element.children), "/"]
            for text, above in blocks:
                for node in {e.node for e in above}:
                    texts[node].append(text)
            rows["host"].append(host)
            rows["page"].append(digest("\n".join(text for text, _ in blocks)))
            rows["nodes"].append([{"node": n, "form": digest(" ".join(forms[n])), "text": digest("\n".join(t))} for n, t in texts.items()])
        nodes = pa.list_(pa.struct([(n, pa.int64()) for n in ("node", "form", "text")]))
        yield pa.RecordBatch.from_pydict(rows, pa.schema([("host", pa.string()), ("page", pa.int64()), ("nodes", nodes)]))


def site_style_tree(pages: DataFrame) -> DataFrame:
    """Rows ``(host, node, pages, importance)`` from pages with ``host`` and ``html``; ``pages`` counts distinct texts.

    Importance is the larger of the entropies of forms and texts, each as a
    part of what it would be if every page differed.
    """
    styles = pages.select("host", "html").mapInArrow(
        _styles, "host string, page long, nodes array<struct<node:long,form:long,text:long>>"
    )
    distinct = styles.dropDuplicates(["host", "page"]).select("host", F.inline("nodes"))
    seen = materialize(distinct, run_dir(pages.sparkSession, "styles"))

    def entropy(feature: str) -> DataFrame:
        counts = seen.groupBy("host", "node", feature).agg(F.count("*").alias("n"))
        whole = counts.groupBy("host", "node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.ln("n")).alias("even"))
        relative = 1 - F.col("even") / (F.col("pages") * F.ln(F.greatest("pages", F.lit(2))))
        return whole.select("host", "node", "pages", relative.alias(feature))

    both = entropy("text").join(entropy("form").drop("pages"), ["host", "node"])
    return both.select("host", "node", "pages", F.greatest("text", "form").alias("importance"))


def main_text(html: str, dull: frozenset[int]) -> str:
    """Blocks of a page outside its unimportant branches, one to a line."""
    blocks, _ = page_blocks(html)
    return "\n".join(
        text
        for text, above in blocks
        if not (above and above[-1].aside) and ((above and above[-1].landmark) or not any(e.node in dull for e in above))
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = zip(batch.column("html").to_pylist(), batch.column("dull").to_pylist(), strict=True)
        texts = [main_text(html or "", frozenset(dull or ())) for html, dull in pages]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Per page: ``id_col``, ``url`` and its main ``text``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), "url", "html", host.alias("host"))
    tree = site_style_tree(rows)
    dull = tree.filter((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    # A site has as many nodes as its templates have elements, however many pages there are.
    by_host = dull.groupBy("host").agg(F.collect_list("node").alias("dull"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, url string, text string"
    return rows.join(by_host, "host", "left").mapInArrow(_texts, schema).withColumnRenamed("id", id_col)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
