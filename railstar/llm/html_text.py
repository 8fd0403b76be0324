"""Extract the main text of web pages by the layout that the pages of a host agree on.

Every page proposes the container that looks most like its article, and its host's pages vote
on the path of tags and classes that leads there.  Numbers in classes don't count, so
``post-17`` and ``post-18`` are one path.  Each page is then read again and gives the text
under the path that most pages of its host chose.  A page whose comments are longer than
its article is thus read like its neighbours.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railstar.llm.corpus import beside_other_columns, read_corpus_table, staged

# Elements that never have an end tag.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text is never part of an article.
_NEVER = frozenset("script style noscript template title nav aside footer form button select "
                   "textarea iframe object svg dialog menu".split())
# Words in a class, an id or a role that mark what surrounds an article.
_AROUND = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment "
                    "comments consent cookie cookies disqus footer gdpr masthead menu modal nav "
                    "navbar navigation newsletter notice popup promo promoted related replies reply "
                    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Elements that may hold an article, and so may stand on a path.
_CONTAINERS = frozenset("html body main article section div td".split())
# Elements that begin a new block of text.
_BLOCKS = _CONTAINERS | frozenset(
    "address blockquote caption center dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li ol p pre summary table tbody tfoot th thead tr ul".split())
# An open element of the first kind ends where one of the others begins.
_ENDED_BY = {"p": _BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody"},
             "th": {"td", "th", "tr", "tbody"}}
# What is open around these stays open when something begins within them.
_KEEP_OPEN = _CONTAINERS - {"td"} | frozenset("blockquote ol table ul dl".split())
_WORDS = re.compile(r"[a-z]+")
_NUMBERS = re.compile(r"\d+")
_PASSED_ON = 0.5
# A path counts for a host if at least this share of its pages chose it, so a host has at most
# one path for each such share.
_LEAST_SHARE = 0.05


class Element:
    """An open or ended element, the path to it, and whether its text is left out."""

    __slots__ = ("tag", "path", "parent", "left_out", "in_link")

    def __init__(self, tag: str, attributes: dict[str, str | None], parent: Element | None):
        self.tag, self.parent = tag, parent
        self.path = parent.path if parent else ""
        if tag in _CONTAINERS:
            classes = _NUMBERS.sub("#", (attributes.get("class") or "").lower()).split()
            self.path += "/" + ".".join([tag, *sorted(set(classes))])
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.left_out = bool(parent and parent.left_out) or tag in _NEVER or self._is_around(attributes)

    def _is_around(self, attributes: dict[str, str | None]) -> bool:
        if self.tag in ("html", "body", "main"):
            return False
        if self.tag in ("header", "article"):
            # An article has its heading in a header; an article within one is a comment.
            inside = self.parent
            while inside and inside.tag != "article":
                inside = inside.parent
            return bool(inside) == (self.tag == "article")
        marks = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")).lower()
        return bool(marks) and not _AROUND.isdisjoint(_WORDS.findall(marks))


class PageReader(HTMLParser):
    """Reads a page into blocks: the path to each, its text, and how much of that is in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", {}, None)]
        self.blocks: list[tuple[str, str, int]] = []
        self._text: list[str] = []
        self._in_links = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self.open[-1].path, text, self._in_links))
        self._text, self._in_links = [], 0

    def _end(self, position: int) -> None:
        if any(e.tag in _BLOCKS for e in self.open[position:]):
            self._end_block()
        del self.open[position:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        for position in range(len(self.open) - 1, 0, -1):
            around = self.open[position].tag
            if tag in _ENDED_BY.get(around, ()):
                self._end(position)
                break
            if around in _KEEP_OPEN:
                break
        if tag in _BLOCKS:
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID:
            self.open.append(Element(tag, dict(attrs), self.open[-1]))

    def handle_endtag(self, tag: str) -> None:
        for position in range(len(self.open) - 1, 0, -1):
            if self.open[position].tag == tag:
                self._end(position)
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self._text.append(data)
            if self.open[-1].in_link:
                self._in_links += len(data)


def best_path(page: PageReader) -> str:
    """The path whose text is worth most; a path gets half of what the ones below it are worth.

    Text in links counts against its block.  Where the path leads through an ``article`` or
    ``main`` element, the whole of that element is meant.  Empty for a page without text.
    """
    worth: Counter = Counter()
    for path, text, in_links in page.blocks:
        value = float(max(0, len(text) - 2 * in_links))
        while value:
            worth[path] += value
            value = value * _PASSED_ON if path else 0
            path = path.rpartition("/")[0]
    if not worth:
        return ""
    steps = max(worth, key=worth.get).split("/")
    for tag in ("article", "main"):
        for n, step in enumerate(steps):
            if step.split(".")[0] == tag:
                return "/".join(steps[:n + 1])
    return "/".join(steps)


def text_under(page: PageReader, paths: list[str]) -> str:
    """Blocks below the first of ``paths`` that the page has text under, a line for each."""
    for path in paths:
        lines = [text for at, text, _ in page.blocks if at == path or at.startswith(path + "/")]
        if lines:
            return "\n".join(lines)
    return ""


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each path was chosen, by host."""
    def counted(votes: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([host for host, _ in votes], pa.string()),
             pa.array([path for _, path in votes], pa.string()),
             pa.array(list(votes.values()), pa.int64())], names=["host", "path", "votes"])

    votes: Counter = Counter()
    for batch in batches:
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
            path = best_path(PageReader(html.as_py() or ""))
            if path:
                votes[host, path] += 1
        if len(votes) > 50_000:
            yield counted(votes)
            votes = Counter()
    if votes:
        yield counted(votes)


def host_of(url: Column) -> Column:
    """Host of an address in small letters; empty where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_layouts(pages: DataFrame) -> DataFrame:
    """(host, paths): where the pages of each host have their article, most votes first.

    ``pages`` has ``host`` and ``html``.  A path needs ``_LEAST_SHARE`` of its host's votes, which
    bounds the number of paths.  Ties go to the path that sorts first.
    """
    votes = staged(pages.select("host", "html").mapInArrow(
        _votes, "host string, path string, votes long"), "votes")
    by_path = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    by_host = votes.groupBy("host").agg(F.sum("votes").alias("all_votes"))
    chosen = by_path.join(by_host, "host").where(F.col("votes") >= _LEAST_SHARE * F.col("all_votes"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return staged(chosen.groupBy("host").agg(ranked.alias("ranked"))
                  .select("host", F.col("ranked.path").alias("paths")), "layouts")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page, to ``pages``, which needs ``url`` and ``html``.

    The article comes without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments.  Character references are decoded, each run of white
    space is one space, and each block of text (paragraph, heading, list item) is a line.

    Pages are read twice: once to vote, once with the votes of their host at hand.  A page
    without text under any path of its host gives that under its own best path.  Pages without
    an address vote together.  Null and empty pages, and pages without an article, have an
    empty text; repeated pages vote as often as they occur.  A ``text`` column of ``pages`` is
    replaced, other columns stay.  An empty table gives no rows.

    The layouts of all hosts are joined by host: Spark sends them to every task while they are
    small, and otherwise shuffles and splits the pages of a large host.
    """
    @F.pandas_udf("string")
    def extracted(html: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for sources, layouts in html:
            found = []
            for source, paths in zip(sources, layouts):
                page = PageReader(source or "")
                found.append(text_under(page, [*(paths if paths is not None else ()), best_path(page)]))
            yield pd.Series(found, dtype=object)

    def extract(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("host", host_of(F.col("url")))
        return rows.join(host_layouts(rows), "host", "left").withColumn(
            "text", extracted("html", "paths"))

    return beside_other_columns(pages, ["url", "html"], extract, ("text",))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_articles(read_corpus_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
