"""Main text of web pages, with a style tree of each site to tell its template from its content.

The pages of one host are merged into a tree of styles: a node is a path of tags and
class names. A node whose presentation and text hardly vary over the host's pages is
template and has low importance; its branch is cut from every page. Elements that
say what they are (menus, adverts, forms) go by name, and where a page marks its
article, only that is read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ByteType, LongType, StringType, StructField, StructType

from landed_margin.llm.shared import arrow_rows, table

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr img".split()
)
MAIN = {"article", "main"}
NOISE_TAGS = set("head title script style noscript template nav footer aside form button select textarea input iframe object svg canvas dialog menu audio video".split())
NOISE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar toolbar".split())
#: Elements that end a paragraph left open.
ENDS_PARAGRAPH = set(
    "address article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "search section summary table ul".split()
)
#: First or last parts of class names and ids that mark an element as no part of the article.
NOISE_NAMES = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent gdpr notice notices newsletter subscribe subscription signup login social share sharing comment "
    "comments disqus related recommended popup modal overlay widget toolbar pagination pager search".split()
)
#: Parts of class names that say what an element holds, not what it is about.
CONTAINER_NAMES = set("area articles bar block box button buttons container form group icons inner item items link links list panel posts section stories text thread widget wrap wrapper".split())
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
NODES = StructType([StructField("host", StringType()), StructField("node", LongType()), StructField("kind", ByteType()), StructField("value", LongType())])
#: Parts into which a host's pages are dealt, so that a large site is spread over tasks.
HOST_PARTS = 64
#: The node that stands for a whole page.
PAGE = 0


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@dataclass
class Element:
    tag: str
    path: int
    noise: bool
    main: bool


@dataclass
class Block:
    """One run of text between block boundaries, and where it stands: its path of tags and class names as a digest."""

    path: int
    main: bool
    style: str
    text: str


class PageParser(HTMLParser):
    """Splits a page into its blocks, leaving out elements that are noise by name."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack = [Element("", PAGE, False, False)]
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.inline: list[str] = []

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            at = self.stack[-1]
            self.blocks.append(Block(at.path, at.main, " ".join(self.inline), text))
        self.parts, self.inline = [], []

    def end_paragraph(self) -> None:
        """Close the paragraph that is open, if only inline elements lie in it."""
        self.flush()
        place = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag not in INLINE), 0)
        if self.stack[place].tag == "p":
            del self.stack[place:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in ENDS_PARAGRAPH:
            self.end_paragraph()
        if tag in VOID:
            return
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "td", "th", "tr", "dd", "dt") and self.stack[-1].tag in ("p", tag):
                self.stack.pop()
        above, names = self.stack[-1], dict(attributes)
        noise = above.noise or is_noise(tag, names, above.main)
        if tag in INLINE and not noise:
            self.inline.append(tag)
            return
        path = above.path if tag in INLINE else digest(f"{above.path}/{tag}.{names.get('class') or ''}")
        self.stack.append(Element(tag, path, noise, above.main or tag in MAIN))

    def handle_endtag(self, tag: str) -> None:
        place = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag), 0)
        if tag not in INLINE:
            self.flush()
        if place:
            del self.stack[place:]

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].noise:
            self.parts.append(data)


def is_noise(tag: str, attributes: dict[str, str | None], in_main: bool) -> bool:
    """Whether an element's tag, role, class or id says that it is no part of an article."""
    if tag in ("html", "body", *MAIN):
        return False
    if tag in NOISE_TAGS or tag == "header" and not in_main or "hidden" in attributes or (attributes.get("role") or "").lower() in NOISE_ROLES:
        return True
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        words = re.split(r"[-_]+", name.strip("-_"))
        if in_main and not NOISE_NAMES | CONTAINER_NAMES >= set(words):
            continue  # an article can be about share prices or notice periods
        if words[0] not in ("has", "with", "no", "without") and (words[0] in NOISE_NAMES or words[-1] in NOISE_NAMES or words[-1] == "header" and not in_main):
            return True
    return False


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page's article, or of the whole page where none is marked."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return [block for block in parser.blocks if block.main] or parser.blocks


def style_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page, each style node's presentation (kind 0) and text (kind 1) as digests."""
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            nodes: dict[int, tuple[list[str], list[str]]] = {}
            for block in (blocks := page_blocks(html)):
                styles, texts = nodes.setdefault(block.path, ([], []))
                styles.append(block.style)
                texts.append(block.text)
            for node, (styles, texts) in nodes.items():
                rows += [(host, node, 0, digest("\n".join(styles))), (host, node, 1, digest("\n".join(texts)))]
            rows.append((host, PAGE, 1, digest("\n".join(block.text for block in blocks))))
        yield arrow_rows(rows, NODES)


def template_nodes(pages: DataFrame, least_pages: int, least_importance: float) -> DataFrame:
    """Each host's style nodes of low importance: host, template (an array of nodes).

    A node's importance is the larger of the entropies, in bits, of its presentation
    and its text over the pages that have it: 0 when all are alike, 1 when two texts
    are equally frequent, on a host of any size. Hosts whose pages are mostly copies
    of each other have no template to tell.
    """
    counts = pages.mapInArrow(style_nodes, NODES).groupBy("host", "node", "kind", "value").agg(F.count("*").alias("n"))
    pages_with = F.sum("n")
    entropy = F.log2(pages_with) - F.sum(F.col("n") * F.log2("n")) / pages_with
    kinds = counts.groupBy("host", "node", "kind").agg(pages_with.alias("pages"), entropy.alias("entropy"))
    nodes = kinds.groupBy("host", "node").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
    low = (F.col("node") != PAGE) & (F.col("pages") >= least_pages) & (F.col("importance") < least_importance)
    hosts = nodes.groupBy("host").agg(F.collect_list(F.when(low, F.col("node"))).alias("template"), F.max(F.when(F.col("node") == PAGE, F.col("importance") / F.log2(F.greatest("pages", F.lit(2))))).alias("variety"))
    return hosts.where((F.size("template") > 0) & (F.col("variety") >= 0.5)).select("host", "template")


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))


def extract_main_text(pages: DataFrame, least_pages: int = 8, least_importance: float = 0.5) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one space,
    and the blocks are joined in page order by one space. Style nodes that
    `least_pages` or more pages of a host have, with an importance below
    `least_importance`, are cut. A null, empty or text-free page gives an empty text;
    a null or odd url counts as one host of its own kind. Repeated rows are kept.
    """
    shape = StructType([StructField("page_id", pages.schema["page_id"].dataType), StructField("url", StringType()), StructField("text", StringType()), StructField("n_chars", LongType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page, url, html, template in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "html", "template"))):
                cut = set(template or ())
                text = " ".join(block.text for block in page_blocks(html) if block.path not in cut)
                rows.append((page, url, text, len(text)))
            yield arrow_rows(rows, shape)

    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    templates = template_nodes(source.select("host", "html"), least_pages, least_importance)
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    spread = source.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    joined = spread.join(templates, ["host", "part"], "left").select("page_id", "url", "html", F.col("template").cast(ArrayType(LongType())))
    return joined.mapInArrow(read, shape)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, folder, "pages"))
