"""The main text of web pages, told from the parts that a site repeats.

The pages of a host are merged into one tree of styles. A node of it is a path of tags and classes, and
stands for the elements in that place on all pages. Its importance lies between 0 and 1 and is measured by
entropy: what differs from page to page is important, both in the texts below a node (its content) and in
the children that it has (its presentation); what stays the same is not. Branches of low importance are cut
from every page. Elements that name their role, such as ``nav``, ``article`` or a class ``cookie-banner``,
start lower or higher, so that hosts with a few pages are cleaned too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.session import materialize

LEAST_IMPORTANCE = 0.5
ROLE_SHIFT = {"noise": -0.6, "main": 0.5, "": 0.0}
STYLE_DECAY = 0.9  # the more styles a node has, the more its presentation counts
LEAST_PAGES = 3  # what fewer pages share says nothing about the site

# Elements whose content is not text of the page, with their whole content.
HIDDEN = frozenset("script style textarea title template noscript iframe object svg math canvas audio video button select".split())
_TO_THE_END = frozenset(("script", "style", "textarea", "title"))
BLOCKS = frozenset("""html head body main article section header footer nav aside form fieldset div p h1 h2 h3 h4 h5 h6
    ul ol menu li dl dt dd table caption thead tbody tfoot tr td th blockquote pre address figure figcaption details
    summary dialog hgroup search center""".split())
BREAKS = frozenset(("br", "hr", "img", "wbr"))
# An element that starts closes an open one of the second group, unless one of the third stands between.
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
           "body": ({"head"}, set())}

NOISE_TAGS = frozenset("nav footer aside form dialog menu search".split())
# Words that open or end a class or id of parts beside the main text.
NOISE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie
    cookies disclaimer footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination
    pager popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar
    widget""".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus discussion replies reply respond".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>""", re.S)
_NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PRIME = (1 << 61) - 1
_BASE = 1_000_003


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()) % _PRIME


@lru_cache(maxsize=1 << 16)
def _style(tag: str, attributes: str) -> tuple[int, str]:
    """The signature of an element and the role that its tag, classes and id name."""
    names = [n for found in _NAMES.findall(attributes) for n in "".join(found).split()] if attributes else []
    ends = {w.lower() for name in names if (words := _WORDS.findall(name)) for w in (words[0], words[-1])}
    if ends & COMMENT_WORDS:
        role = "comments"
    elif tag in ("article", "main"):
        role = "main"
    elif tag in NOISE_TAGS:
        role = "noise"
    elif tag == "header":
        role = "header"
    else:
        role = "noise" if ends & NOISE_WORDS and tag not in ("html", "body") else ""
    return _hash(" ".join([tag, *sorted(re.sub(r"\d+", "", n) for n in names)])), role


@dataclass
class Page:
    """The block elements of a page in their order, and its blocks of text with the element each stands in."""

    parents: list[int] = field(default_factory=lambda: [-1])
    styles: list[int] = field(default_factory=lambda: [0])
    nodes: list[int] = field(default_factory=lambda: [0])
    roles: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _role(own: str, above: str) -> str:
    """The role of an element within another: an article stays one also in a wrapper named after a sidebar."""
    if above == "comments" or own == "comments":
        return "comments"
    if own == "header":
        return above or "noise"
    if own == "noise" or above == "noise" and own != "main":
        return "noise"
    return own or above


def read_page(html: str) -> Page:
    """Split a page into elements and blocks of text, as forgiving as browsers of tags left open."""
    page, stack, tags = Page(), [0], [""]
    pieces: list[str] = []

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            page.blocks.append((stack[-1], text))

    def close(names: set[str], fence: set[str]) -> None:
        for k in range(len(tags) - 1, 0, -1):
            if tags[k] in names:
                del stack[k:], tags[k:]
                return
            if tags[k] in fence:
                return

    at = 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at: token.start() if token else len(html)]
        if text:
            pieces.append(unescape(text) if "&" in text else text)
        if not token:
            break
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in BREAKS:
            pieces.append(" ")
        elif tag in HIDDEN and not token[1]:
            finish = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            if finish:
                at = html.find(">", finish.end() - 1) + 1 or len(html)
            elif tag in _TO_THE_END:
                break
        elif tag in BLOCKS:
            end_block()
            if token[1]:
                if tag in tags:
                    close({tag}, set())
                continue
            if tags[-1] == "p":
                del stack[-1], tags[-1]
            if tag in _CLOSES:
                close(*_CLOSES[tag])
            style, role = _style(tag, token[3])
            above = stack[-1]
            stack.append(len(page.nodes))
            tags.append(tag)
            page.parents.append(above)
            page.styles.append(style)
            page.nodes.append((page.nodes[above] * _BASE + style) % _PRIME)
            page.roles.append(_role(role, page.roles[above]))
    end_block()
    return page


def style_rows(page: Page) -> Iterator[tuple[int, int, int, int]]:
    """For each node of a page with text: the node, its text, the text of its parent, and its presentation.

    All but the node are hashes. Elements in the same place, such as the paragraphs of an article, are one
    node with all their texts.
    """
    texts, shapes, last = [0] * len(page.nodes), [0] * len(page.nodes), [0] * len(page.nodes)
    blocks = list(page.blocks)
    for k in range(len(page.nodes) - 1, -1, -1):  # children come after their parents
        while blocks and blocks[-1][0] >= k:
            owner, text = blocks.pop()
            texts[owner] = (texts[owner] * _BASE + _hash(text)) % _PRIME
        above = page.parents[k]
        if k and texts[k]:
            texts[above] = (texts[above] * _BASE + texts[k]) % _PRIME
            if last[above] != page.styles[k]:
                shapes[above] = (shapes[above] * _BASE + page.styles[k]) % _PRIME
                last[above] = page.styles[k]
    merged: dict[int, list[int]] = {}
    for k in range(1, len(page.nodes)):
        if texts[k]:
            row = merged.setdefault(page.nodes[k], [0, texts[page.parents[k]], 0])
            row[0] = (row[0] * _BASE + texts[k]) % _PRIME
            row[2] = (row[2] * _BASE + shapes[k]) % _PRIME
    for node, (text, context, shape) in merged.items():
        yield node, text, context, shape


def main_blocks(page: Page, unimportant: frozenset[int]) -> list[str]:
    """The blocks of a page outside the branches whose importance, moved by their role, is too low."""
    dropped = [False] * len(page.nodes)
    for k in range(1, len(page.nodes)):
        role = "noise" if page.roles[k] == "comments" else page.roles[k]
        importance = (0.0 if page.nodes[k] in unimportant else 1.0) + ROLE_SHIFT[role]
        dropped[k] = importance < LEAST_IMPORTANCE or dropped[page.parents[k]] and page.roles[k] != "main"
    return [text for at, text in page.blocks if not dropped[at]]


def host_of(url: Column) -> Column:
    """The host of an address in lower case, without user, port and ``www.``; null if it has none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)", 1)
    return F.when(host != "", host)


def _site_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, rows = [], []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found = list(style_rows(read_page(html.as_py())))
            hosts += [host] * len(found)
            rows += found
        columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), *columns],
                                         ["host", "node", "text", "context", "shape"])


def node_importance(pages: DataFrame) -> DataFrame:
    """The importance of every node of every host's style tree: (host, node, pages, importance).

    ``pages`` has host and html, without nulls. A text counts once for each different surrounding, so an
    article that stands on many addresses with the same frame is no repetition within itself.

    Content importance is the mean over the node's different texts of 1 - log(pages with the text) /
    log(pages). Presentation importance is the entropy of the children that the node has, over log(pages).
    """
    rows = pages.select("host", "html").mapInArrow(
        _site_rows, "host string, node long, text long, context long, shape long")
    features = rows.select("host", "node", "context", F.explode(F.array(
        F.struct(F.lit(True).alias("content"), F.col("text").alias("value")),
        F.struct(F.lit(False).alias("content"), F.col("shape").alias("value")))).alias("f"))
    seen = (features.select("host", "node", "f.content", "f.value", "context").distinct()
            .groupBy("host", "node", "content", "value").agg(F.count(F.lit(1)).alias("n")))
    log, content = F.ln("n"), F.col("content")
    sums = seen.groupBy("host", "node").agg(
        F.sum(F.when(content, F.col("n"))).alias("pages"), F.sum(F.when(content, log)).alias("shared"),
        F.count(F.when(content, 1)).alias("texts"), F.sum(F.when(~content, F.col("n"))).alias("shown"),
        F.sum(F.when(~content, F.col("n") * log)).alias("alike"), F.count(F.when(~content, 1)).alias("shapes"))
    of_content = 1 - F.col("shared") / F.col("texts") / F.ln("pages")
    of_shape = (F.ln("shown") - F.col("alike") / F.col("shown")) / F.ln("shown")
    weight = F.pow(F.lit(STYLE_DECAY), F.col("shapes") - 1)
    return sums.select("host", "node", "pages", F.when(F.col("pages") < LEAST_PAGES, 1.0).otherwise(
        weight * of_content + (1 - weight) * of_shape).alias("importance"))


def _extracted(schema: pa.Schema):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, unimportant in zip(batch.column(0), batch.column(1), strict=True):
                blocks = main_blocks(read_page(html.as_py() or ""), frozenset(unimportant.as_py() or ()))
                texts.append("\n\n".join(blocks))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], schema=schema)
    return compute


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Replace the html of every page by ``text``, its main text, and add ``n_chars``.

    Blocks are paragraphs, headings, list items and the like; each is one line, with an empty line between two.
    Null or empty html gives empty text. Pages without a host are judged by the roles of their elements alone.
    Repeated pages each keep their text, other columns stay as they are, and columns called ``text`` or
    ``n_chars`` give way. No pages give no rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    host, source = host_of(F.col(f"`{url}`")), F.col(f"`{html}`").cast("string")
    sites = pages.select(host.alias("host"), source.alias("html")).where("host IS NOT NULL AND html <> ''")
    weak = (node_importance(sites).where(F.col("importance") < LEAST_IMPORTANCE)
            .groupBy(F.col("host").alias("__host")).agg(F.collect_list("node").alias("__unimportant")))
    rest = [f for f in pages.schema if f.name not in ("text", "n_chars", html)]
    schema = StructType([*rest, StructField("text", StringType()), StructField("n_chars", LongType())])
    joined = pages.withColumns({"__html": source, "__host": host}).join(materialize(weak, "site_branches"), "__host", "left")
    return joined.select("__html", "__unimportant", *[F.col(f"`{f.name}`") for f in rest]).mapInArrow(
        _extracted(to_arrow_schema(schema)), schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
