"""The main text of web pages, without what a site repeats on all of its pages.

Parts that are no article by their markup (menus, forms, adverts, comments) are skipped while a page is
read. Others only show by recurring: every block element is hashed with all it contains, Spark counts on
how many different pages of a host each hash stands, and elements that recur on many are removed with their
subtrees. Inside an article only whole notices and lists of links are: its paragraphs, headings, lists and
tables are content however often they recur.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Set
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.tables import kept, table

TEMPLATE_PAGES = 10
TEMPLATE_PERCENT = 10
"""An element is part of a host's template from so many pages and this share of its pages on. Pages with the
same main text count once, so that copies of an article are not taken for pages of a template."""
BROADCAST_HOSTS = 200_000
"""Hosts whose templates are sent to every executor; with more, pages are joined by host."""

PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BLOCKS = PROSE | frozenset(
    """address article aside body center dd details dialog div dl dt fieldset figcaption figure footer form header hr html li
    main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
CONTENT = PROSE | frozenset("caption dd dl dt figcaption figure li ol summary table tbody td tfoot th thead tr ul".split())
"""Elements that are content inside an article, with all they hold."""
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
SKIPPED = RAW | frozenset("aside button canvas datalist dialog footer form head map menu nav noscript object select svg template".split())
"""Elements that hold no article text."""
ENDED_BY_NEXT = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
}
"""Open elements that a start tag closes, as their end tags may be left out."""
CONTAINERS = frozenset("article blockquote body details div dl figure html main ol section table td th ul".split())

NOT_ARTICLE = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted promotion recommended related
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
"""Words in a class, id or role that name parts around an article."""
ARTICLE = frozenset("article articlebody body content entry main post story text".split())
"""Words that name the article itself, and win over the others but for comments."""

_TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile("[a-z]+")


class Open(NamedTuple):
    """An element whose end has not come yet."""

    tag: str
    skipped: bool
    region: int
    first_block: int
    content: list[bytes]
    in_content: bool
    unlinked: int


def is_around_article(attributes: str, whole_names: bool = False) -> bool:
    """Whether a tag's class, id or role says that it is not part of the article. With ``whole_names`` only
    names that consist of such a word count."""
    names = [(m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes)]
    words = {w for name in names for w in (name.split() if whole_names else _WORD.findall(name))}
    return bool(words & NOT_ARTICLE) and (not words & ARTICLE or bool(words & {"comment", "comments"}))


def _holds_page(html: str, start: int) -> bool:
    """Whether the form that begins at ``start`` is wrapped around most of a page, as some servers do it."""
    end = html.find("</form", start)
    return 2 * ((end if end >= 0 else len(html)) - start) > len(html) and html.find("<p", start, end) >= 0


class Page:
    """Reads one page: its text blocks, and the hashes of elements that may belong to a template.
    Elements whose hash is in ``templates`` are removed."""

    def __init__(self, html: str, templates: Set[int] = frozenset()):
        self.templates = templates
        self.hashes: set[int] = set()
        self.blocks: list[tuple[int, str]] = []
        self.words: list[str] = []
        self.in_link = False
        self.unlinked = 0  # pieces of text outside links so far
        self.open = [Open("", False, 0, 0, [], False, 0)]
        self._read(html)
        self._end_block()
        while len(self.open) > 1:
            self._close()

    def text(self) -> str:
        """The blocks of the article, else of the main part, else of the page."""
        region = max((r for r, _ in self.blocks), default=0)
        return "\n\n".join(t for r, t in self.blocks if r == region)

    def _read(self, html: str) -> None:
        at = 0
        while (start := html.find("<", at)) >= 0:
            self._add(html[at:start])
            follower = html[start + 1 : start + 2]
            if follower.isalpha() and follower.isascii() or html[start + 1 : start + 3].strip("/ ").isalpha() and follower == "/":
                tag = _TAG.match(html, start)
                if not tag:
                    return  # the page ends inside a tag
                at = tag.end()
                name = tag[1].lower()
                if follower == "/":
                    self._end_tag(name)
                elif name == "form" and _holds_page(html, start):
                    continue
                elif name in RAW:
                    end = re.compile(f"</{name}[\\s/>]", re.I).search(html, at)
                    if not end:
                        return
                    at = end.start()
                    self._start_tag(name, tag[2])
                else:
                    self._start_tag(name, tag[2])
            elif follower in ("!", "?", "/"):
                comment = html.startswith("<!--", start)
                end = html.find("-->" if comment else ">", start + 2)
                if end < 0:
                    return
                at = end + (3 if comment else 1)
            else:
                self._add("<")
                at = start + 1
        self._add(html[at:])

    def _add(self, text: str) -> None:
        if text and not self.open[-1].skipped:
            self.words.append(unescape(text) if "&" in text else text)
            self.unlinked += not self.in_link and not text.isspace()

    def _end_block(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            self.words = []
            if text:
                self.blocks.append((self.open[-1].region, text))
                self.open[-1].content.append(text.encode(errors="replace"))

    def _start_tag(self, name: str, attributes: str) -> None:
        if name == "br":
            self._add(" ")
        if name in BLOCKS:
            self._end_block()
            self._close_before(name)
        if name == "a" or name in BLOCKS:
            self.in_link = name == "a"
        if name in VOID:
            return
        top = self.open[-1]
        skipped = top.skipped or name in SKIPPED or name == "header" and not top.region
        if not skipped and attributes and name not in ("html", "body") and not (top.region and name in PROSE):
            skipped = is_around_article(attributes, whole_names=top.region > 0 and name == "section")
        region = top.region if skipped else max(top.region, {"article": 2, "main": 1}.get(name, 0))
        if name in BLOCKS or skipped:
            in_content = name not in ("article", "main") and (top.in_content or top.region > 0 and top.tag in CONTENT)
            self.open.append(Open(name, skipped, region, len(self.blocks), [], in_content, self.unlinked))

    def _close_before(self, name: str) -> None:
        """Close a paragraph, or an item of the same list or table, that ends where ``name`` begins."""
        ended = ENDED_BY_NEXT.get(name, ())
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth].tag
            if tag == "p" or tag in ended:
                while len(self.open) > depth:
                    self._close()
                return
            if tag in CONTAINERS or tag in SKIPPED:
                return

    def _end_tag(self, name: str) -> None:
        if name == "a":
            self.in_link = False
        if name not in BLOCKS and not self.open[-1].skipped:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == name:
                while len(self.open) > depth:
                    self._close()
                return
            if self.open[depth].tag in SKIPPED:
                return

    def _close(self) -> None:
        if self.open[-1].tag in BLOCKS:
            self._end_block()
        done = self.open.pop()
        if done.skipped or not done.content:
            return
        digest = hashlib.blake2b(b"\0".join([done.tag.encode(), *done.content]), digest_size=8).digest()
        self.open[-1].content.append(digest)
        if done.tag in ("html", "body", "article", "main") or done.region and self._is_content(done):
            return
        number = int.from_bytes(digest, "little", signed=True)
        self.hashes.add(number)
        if number in self.templates:
            del self.blocks[done.first_block :]

    def _is_content(self, done: Open) -> bool:
        """Whether an element of an article is no notice or list of links, or only a part of something else."""
        only_links = done.tag in ("ol", "ul") and done.unlinked == self.unlinked
        return done.in_content or done.tag in CONTENT and not only_links


def _host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lists = [], []
        for html in batch.column(1):
            page = Page(html.as_py())
            digest = hashlib.blake2b(page.text().encode(errors="replace"), digest_size=8).digest()
            texts.append(int.from_bytes(digest, "little", signed=True))
            lists.append(list(page.hashes))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.int64()), pa.array(lists, pa.list_(pa.int64()))], names=["host", "page", "hashes"]
        )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[tuple, frozenset] = {}
        texts = []
        for html, templates in zip(batch.column(2), batch.column(3)):
            own = tuple(templates.as_py() or ())
            texts.append(Page(html.as_py() or "", known.setdefault(own, frozenset(own))).text())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def site_templates(pages: DataFrame) -> DataFrame:
    """The recurring elements of each host: ``host, templates`` (an array of hashes)."""
    found = pages.where("html is not null").select(_host(F.col("url")).alias("host"), "html")
    found = kept(found.mapInArrow(_hashes, "host string, page long, hashes array<long>"), "element-hashes")
    elements = found.select("host", "page", F.explode("hashes").alias("hash")).distinct()
    counts = elements.groupBy("host", "hash").agg(F.count("*").alias("n"))
    totals = found.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    return (
        counts.where(F.col("n") >= TEMPLATE_PAGES)
        .join(totals, "host")
        .where(F.col("n") * 100 >= F.col("pages") * TEMPLATE_PERCENT)
        .groupBy("host")
        .agg(F.collect_list("hash").alias("templates"))
    )


def page_texts(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text``: the blocks of the main text in page order, with an empty line
    between them.

    Null html gives an empty text. Pages without a host in their url count as one host. Null and
    repeated ids are carried along; other columns are not read.
    """
    templates = kept(site_templates(pages), "site-templates")
    few = templates.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    rows = rows.join(F.broadcast(templates) if few else templates, "host", "left").select("page_id", "url", "html", "templates")
    return rows.mapInArrow(_texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages and its length."""
    return page_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
