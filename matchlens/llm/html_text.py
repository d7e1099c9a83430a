"""The main text of web pages.

The standard library's streaming parser turns a page into lines, one per
block of text, each with its text-to-tag ratio. Menus, adverts, forms and
other parts that a page marks as such count as ratio zero, unless such a part
holds most of the page: then its name only describes the layout. Gaussian smoothing
spreads the ratios along the page, and lines above one standard deviation
mark the content. Short lines between them, and runs of lines that lead up to
them or follow them, belong to the content too, so headings, lists and closing
lines of an article stay, while lists of links to the same site at its ends go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.text import read_corpus, slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
SILENT = frozenset("head title script style noscript template svg math iframe object canvas audio video datalist".split())
#: Elements that are not part of an article.
APART = frozenset("nav footer aside menu dialog button select textarea".split())
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub"
    " sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark an advert, also within a line.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
#: The same for all parts that don't belong to the article.
MARKS = ADVERTS | frozenset(
    "banner cookie cookies consent gdpr"
    " notice notification alert popup modal overlay newsletter subscribe subscription signup login sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs masthead footer comment comments disqus replies respond discussion share sharing"
    " social related recommended widget toolbar search complementary contentinfo".split()
)
#: The same for articles within a page, which can be readers' comments.
COMMENT_MARKS = frozenset("comment comments reply replies disqus".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A tag that a cut-off page leaves open.
UNFINISHED = re.compile(r"</?[a-zA-Z!][^>]*|</?")
SIGMA = 1.0
#: A marked part with one of these, or with several paragraphs, can be the frame of the whole page.
TITLES = frozenset("h1 h2 main article".split())
PARAGRAPHS = 3


class Part:
    """The page, a form, or a part with a marked name: what it holds, and the parts within it."""

    def __init__(self, outer: Part | None = None, comments: bool = False) -> None:
        self.inner: list[Part] = []
        self.outer, self.comments, self.shown = outer, comments, False
        self.own = self.length = self.paragraphs = 0  # own text is in none of the inner parts
        self.titled = False
        if outer:
            outer.inner.append(self)

    def show(self) -> None:
        """Show this part, and the largest one within it if that holds most of the text: then it is only a frame."""
        part: Part | None = self
        while part:
            part.shown, own = True, part.own
            part = max(part.inner, key=lambda p: p.length, default=None)
            whole = part and (part.titled or (part.paragraphs >= PARAGRAPHS and not part.comments))
            if not whole or part.length < own:
                return


class PageLines(HTMLParser):
    """Collects ``(text, tags, region, in an article, mostly links)`` for each line; the text of parts set apart is None."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str | None, int, int, bool, bool]] = []
        # Tag, set apart, region, in an article, innermost marked part, unseen within a line.
        self.page = Part()
        self.open: list[tuple[str, bool, int, bool, Part, bool]] = [("", False, 0, False, self.page, False)]
        self.parts: list[Part] = []
        self.text: list[str] = []
        self.tags = self.regions = self.linked = 0
        self.inner = False  # whether the last link leads to the same site

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        _, apart, region, article, part, _ = self.open[-1]
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            self.lines.append((None if apart and text else text, self.tags, region, article, 2 * self.linked > len(text)))
            self.parts.append(part)
        if not apart:
            part.own += len(text)
            while part:
                part.length, part = part.length + len(text), part.outer
        self.text, self.tags, self.linked = [], 0, 0

    def article_lines(self) -> list[tuple[str | None, int, int, bool, bool]]:
        """All lines, those of marked parts without their text, unless such a part frames the page."""
        self.page.show()
        return [line if part.shown or not line[0] else (None, *line[1:]) for line, part in zip(self.lines, self.parts)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag not in SILENT:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, apart, region, article, part, unseen = self.open[-1]
        names = self.names(attrs)
        unseen = unseen or tag in SILENT or (tag in INLINE and not names.isdisjoint(ADVERTS)) or self.hidden(tag, attrs)
        apart = apart or tag in APART or (tag == "header" and not article)
        marked = tag == "form" or not names.isdisjoint(COMMENT_MARKS if tag == "article" else MARKS)
        if marked and not apart and tag not in INLINE and tag not in ("html", "body", "main"):
            part = Part(part, comments=not names.isdisjoint(COMMENT_MARKS))
        elif tag in TITLES or tag == "p":
            outer = part
            while outer:
                outer.titled, outer.paragraphs, outer = outer.titled or tag != "p", outer.paragraphs + 1, outer.outer
        if tag in ("article", "main") and not article:
            article = True
            self.regions = region = self.regions + 1
        elif tag in ("div", "section") and not article:
            self.regions = region = self.regions + 1
        self.open.append((tag, apart, region, article, part, unseen))
        if tag == "a":
            address = next((value for name, value in attrs if name == "href"), None) or ""
            self.inner = not re.match(r"[a-z]+:|//|#", address, re.I)

    def names(self, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words of an element's class, id and role."""
        return {w.lower() for name, value in attrs if name in ("class", "id", "role") and value for w in NAME.findall(value)}

    def hidden(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        return tag not in ("html", "body") and any(
            name == "hidden" or (name == "style" and value and re.search(r"display\s*:\s*none", value)) for name, value in attrs
        )

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in SILENT:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][-1]:
            return
        self.text.append(data)
        if self.inner and any(tag == "a" for tag, *_ in self.open[-3:]):
            self.linked += len(data)


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach), kernel / kernel.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article of one page, a line per block; empty if the page has none."""
    page, html = PageLines(), html or ""
    cut = html.rfind("<")
    page.feed(html[:cut] if cut >= 0 and UNFINISHED.fullmatch(html, cut) else html)
    page.close()
    page.end_line()
    lines = page.article_lines()
    # An article that the page marks as such is the only candidate.
    if any(line[0] and line[3] for line in lines):
        lines = [line if line[3] else (None, *line[1:]) for line in lines]
    if not any(text for text, *_ in lines):
        return ""
    ratios = smoothed(np.array([len(text or "") / max(tags, 1) for text, tags, *_ in lines]))
    return "\n".join(line[0] for line, kept in zip(lines, content_lines(lines, ratios)) if kept)


def content_lines(lines: list[tuple[str | None, int, int, bool, bool]], ratios: np.ndarray) -> list[bool]:
    """Whether each line is dense text, lies between dense lines of its region, or continues a run that holds one."""
    least = ratios.std()
    dense = [bool(line[0]) and ratio >= least for line, ratio in zip(lines, ratios)]
    first, last = {}, {}
    for i, line in enumerate(lines):
        if dense[i]:
            first.setdefault(line[2], i)
            last[line[2]] = i
    kept = [bool(text) and first.get(region, i + 1) <= i <= last.get(region, -1) for i, (text, _, region, *_) in enumerate(lines)]
    for order in (range(len(lines)), range(len(lines) - 1, -1, -1)):
        going = False
        for i in order:
            text, _, _, article, linked = lines[i]
            if text is None and not article:
                going = False
            elif text:
                going = dense[i] or (going and not linked)
                kept[i] = kept[i] or going
    return kept


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without the html, plus ``text``; a clashing ``text`` column is replaced.

    Null, empty and text-free pages give an empty text. Unclosed and cut-off
    markup is read as far as it goes.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(*others, F.col(html_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = pa.array([main_text(h.as_py()) for h in part.column("text")], pa.string())
                yield part.set_column(len(others), "text", texts)

    return rows.mapInArrow(run, rows.schema)


def run_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every stored page and its length in characters."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
