"""Extract the main text of web pages by line-block distribution.

Markup is stripped into text blocks, one per line, in page order. The length of a line is
the number of its characters outside links; it is zero for menus, headers, footers,
sidebars, notices, adverts, forms and reader comments, and, where the page marks an
article, for what lies outside it. The lengths are summed over sliding windows of lines.
The main text lies where the sums surge and ends where they dive to nothing. It reaches back
over the headings and short paragraphs before the surge, and goes on after a list of links
that its own container holds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines of a window, and the length at which running text surges on a page that marks no article.
WINDOW_LINES = 3
SURGE_CHARS = 86

#: Elements whose content is never read as markup or text.
_RAW = "script|style|title|textarea|noscript|template|iframe|svg|object|select"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<({_RAW})\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*(?:>|\Z)|<[a-z][^<>]*(?:>|\Z)""", re.I | re.S)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BOILERPLATE = frozenset("nav aside footer form button menu dialog fieldset".split())
_CONTAINERS = frozenset(("article", "main"))
#: Elements that hold the parts of a text together.
_BOXES = frozenset(("article", "main", "div", "section", "td", "center"))
#: Words in class, id or role that mark a part as not belonging to the article.
_MARKS = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|sidebar|cookies?|consent|gdpr|notice|"
    r"alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|comments?|disqus|replies|respond|related|recommended|"
    r"share|sharing|social|breadcrumbs?|pagination|pager|menu|nav|navbar|navigation|footer|masthead|toolbar|complementary|"
    r"contentinfo|search|widget|skip-link)(?![a-z])", re.I)
#: The same for elements that hold whole articles; a reader comment is often marked up as one.
_ARTICLE_MARKS = re.compile(r"(?<![a-z])(?:comments?|repl(?:y|ies))(?![a-z])", re.I)
_MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)


def _is_boilerplate(name: str, attributes: str, in_article: bool, holds_most: bool) -> bool:
    """Whether an element does not belong to the article.

    A class such as ``has-sidebar`` describes the page around it. A mark that is only part of
    a name therefore does not count on an element that holds most of the page's text.
    """
    if name in _BOILERPLATE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body"):
        return False
    if _HIDDEN.search(attributes):
        return True
    marks = _ARTICLE_MARKS if name in _CONTAINERS else _MARKS
    names = [n for value in _MARKED.findall(attributes) for n in value.strip("\"'").split()]
    return any(marks.fullmatch(n) if holds_most else marks.search(n) for n in names)


def _element_ends(tokens: list[re.Match]) -> dict[int, int]:
    """Index of the closing tag of every element that the page closes, by that of its opening tag."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for k, token in enumerate(tokens):
        if token[3]:
            held = opened.setdefault(token[3].lower(), [])
            if not token[2]:
                held.append(k)
            elif held:
                ends[held.pop()] = k
    return ends


def _lines(page: str) -> tuple[list[str], list[int], list[bool], list[int]]:
    """Text, length outside links, whether an article holds it, and its innermost box, for every block that is not boilerplate."""
    tokens = list(_TOKEN.finditer(page))
    ends = _element_ends(tokens)
    # Characters of text before each tag, markup left out.
    before = np.cumsum([0, *(b.start() - a.end() for a, b in zip(tokens, tokens[1:]))]).tolist()
    texts, lengths, inside, boxes = [], [], [], []
    opened = [("", -1)]
    parts: list[str] = []
    linked = article = at = 0
    link = False

    def close_line() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            texts.append(text)
            lengths.append(max(0, len(text) - linked))
            inside.append(article > 0)
            boxes.append(opened[-1][1])
        parts, linked = [], 0

    k = 0
    while k <= len(tokens):
        token = tokens[k] if k < len(tokens) else None
        text = page[at: token.start() if token else len(page)]
        parts.append(text)
        if link:
            linked += len(text)
        if token is None:
            break
        at, name = token.end(), (token[3] or "").lower()
        if name and not token[2] and name not in _VOID and _is_boilerplate(
                name, token[4], article > 0, k in ends and 2 * (before[ends[k]] - before[k]) > before[-1]):
            if name not in _INLINE:
                close_line()
            end = ends.get(k)
            if end is not None:
                k, at = end, tokens[end].end()
        elif name == "br":
            parts.append(" ")
        elif name == "a":
            link = not token[2]
        elif name and name not in _INLINE:
            close_line()
            if name in _CONTAINERS:
                article = max(0, article + (-1 if token[2] else 1))
            if name in _BOXES and not token[2]:
                opened.append((name, k))
            elif name in _BOXES and (depth := next((d for d in range(len(opened) - 1, 0, -1) if opened[d][0] == name), 0)):
                del opened[depth:]
        k += 1
    close_line()
    return texts, lengths, inside, boxes


def _flows(sums: np.ndarray, boxes: list[int] | None) -> list[tuple[int, int]]:
    """First line and end of every run of text; runs that only links part are one where both sides are in the same box."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]])))
    flows: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] - WINDOW_LINES + 1).tolist(), strict=True):
        if boxes and flows and boxes[flows[-1][1] - 1] == boxes[start]:
            start = flows.pop()[0]
        flows.append((start, end))
    return flows


def main_text(page: str | None) -> str:
    """Blocks of the main text, each with single spaces, joined by line feeds; empty if there is none."""
    texts, lengths, inside, boxes = _lines(page or "")
    if not texts:
        return ""
    marked = any(inside)
    length = np.array([(n or 1) if within else 0 for n, within in zip(lengths, inside, strict=True)] if marked else lengths)
    sums = np.convolve(length, np.ones(WINDOW_LINES, dtype=int))
    surge = 1 if marked else min(SURGE_CHARS, int(sums.max()))
    if not surge:
        return ""
    best = (0, 0, 0)
    for start, last in _flows(sums, None if marked else boxes):
        if (high := np.flatnonzero(sums[start:last + WINDOW_LINES - 1] >= surge)).size:
            first = start + int(high[0])
            first = first if marked or length[first] >= surge else max(start, first - WINDOW_LINES + 1)
            for line in range(min(first, last) - 1, start - 1, -1):
                if length[line] and (line + 1 == first or boxes[line] == boxes[first]):
                    first = line
            best = max(best, (int(length[first:last].sum()), first, last))
    return "\n".join(texts[best[1]:best[2]])


def extract_main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the main text) of every page, from its whole html.

    NULL, blank and text-free pages give an empty text. Repeated rows are read each;
    other columns are ignored, and an empty table gives no rows.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    columns = [F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")]]
    return pages.select(*columns).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Main text of every web page with its length."""
    texts = extract_main_texts(spark.read.parquet(f"{location}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
