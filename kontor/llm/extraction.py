"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import functools
import html
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
                   r"(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
BLOCKS = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
    "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "title", "tr", "ul"))
# Elements nested deeper lie beside each other, as in browsers.
MAX_DEPTH = 512
VOID = frozenset(("hr",))
# Elements whose content is no markup.
RAW = frozenset(("script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "math", "select"))
# Elements that never hold main text.
ASIDE = frozenset(("head", "nav", "menu", "aside", "footer", "form", "dialog", "fieldset"))
# Words in class, id or role that name the parts around the main text.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|popup|"
    r"modal|newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|comments?|"
    r"respond|disqus|replies|related|recommended|share|sharing|social|widget|pagination|pager|login|search|"
    r"complementary|contentinfo)(?:$|[\s_-])", re.I)
# Readers' comments can be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
HREF = re.compile(r"\bhref\s*=", re.I)
HEADING = re.compile(r"h[1-6]$")
# What an open element of the same kind gives way to.
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "head": {"body"}}
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    """A block of text: its tag path, how much of it is outside links, whether it lies in an
    element that never holds main text, and the elements around it that are named like a
    part beside the main text, as (number, label)."""

    path: str
    text: str
    unlinked: int
    aside: bool
    named: tuple[tuple[int, str], ...]


class Element(NamedTuple):
    """An open element, with what it and the elements around it make of the blocks in it."""

    name: str
    path: str
    aside: bool
    in_article: bool
    named: tuple[tuple[int, str], ...]


def text_blocks(page: str) -> list[Block]:
    """Every block of text in page order.

    Inline elements belong to the block around them. Open elements are closed where the
    next one implies it, so pages with missing end tags keep sensible paths.
    """
    blocks: list[Block] = []
    open_tags: list[Element] = []
    page_itself = Element("", "", False, False, ())
    parts: list[str] = []
    linked, link_depth = 0, None

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            around = open_tags[-1] if open_tags else page_itself
            blocks.append(Block(around.path, text, max(0, len(text) - linked), around.aside, around.named))
        linked = 0

    at, last = 0, page.rfind(">") + 1
    while match := TOKEN.search(page, at, last):
        parts.append(page[at:match.start()])
        if link_depth is not None:
            linked += len(SPACE.sub(" ", html.unescape(parts[-1])))
        at = match.end()
        name = (match["name"] or "").lower()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            at = len(page)
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link_depth = len(open_tags) if not match["close"] and HREF.search(match["attributes"]) else None
        elif name in RAW and not match["close"]:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in BLOCKS:
            flush()
            if match["close"]:
                depth = next((i for i in reversed(range(len(open_tags))) if open_tags[i].name == name), None)
                if depth is not None:
                    del open_tags[depth:]
            else:
                while open_tags and name in CLOSED_BY.get(open_tags[-1].name, ()):
                    open_tags.pop()
                if name not in VOID:
                    del open_tags[MAX_DEPTH - 1:]
                    labels = " ".join(filter(None, sum(ATTRIBUTE.findall(match["attributes"]), ())))
                    named = ASIDE_NAMES.search(labels) and name not in ("html", "body")
                    around = open_tags[-1] if open_tags else page_itself
                    outside = name in ASIDE or name == "header" and not around.in_article
                    open_tags.append(Element(
                        name, f"{around.path}/{name}".lstrip("/"), around.aside or outside,
                        around.in_article or name in ("article", "main"),
                        (*around.named, (match.start(), labels)) if named else around.named))
            if link_depth is not None and len(open_tags) < link_depth:  # a link ends with the element around it
                link_depth = None
    parts.append(page[at:].partition("<!--")[0])
    flush()
    return blocks


def path_ratios(blocks: list[Block]) -> dict[str, float]:
    """Text outside links and punctuation per block of each tag path, fused.

    Both ratios are means over all blocks of the path, so one short paragraph scores like
    its long neighbours.
    """
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        total = sums[block.path]
        total[0] += block.unlinked
        total[1] += len(PUNCTUATION.findall(block.text))
        total[2] += 1
    return {path: float(np.sqrt(chars / n * (1 + marks / n))) for path, (chars, marks, n) in sums.items()}


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Neighbouring blocks averaged with Gaussian weights."""
    weights = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    ones = np.convolve(np.ones(len(ratios)), weights, "same")
    return np.convolve(ratios, weights, "same")[:len(ratios)] / ones[:len(ratios)] if len(ratios) > 4 else ratios


def beside_main_text(blocks: list[Block], scores: np.ndarray) -> set[tuple[int, str]]:
    """The named elements that do hold a part beside the main text.

    A name alone does not tell: ``has-sidebar`` may hold the whole page. An element with
    most of the scored text, or of that in article and main elements where there are any,
    holds the main text. Comments do so only when there is no other text.
    """
    weights = scores * [len(b.text) for b in blocks]
    marked = np.array([bool({"article", "main"} & set(b.path.split("/"))) for b in blocks])
    if weights[marked].sum() > 0:
        weights = weights * marked
    held: dict[tuple[int, str], float] = defaultdict(float)
    for block, weight in zip(blocks, weights):
        for element in block.named:
            held[element] += weight
    total = weights.sum()
    return {e for e, weight in held.items() if weight <= total * (0.999 if COMMENTS.search(e[1]) else 0.5)}


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty when there are none.

    The best path outside menus, notices and the like marks the content. Its section is the
    outermost article or main element, else the element around it. Headings, paragraphs,
    lists and tables in it belong to the text around them, however short they are. Paths
    that are mostly links, and text put straight into a ``div`` or ``section``, have to
    reach half the section's mean ratio, or they are link lists and adverts. On pages
    without article and main, blocks elsewhere join when their score is above the mean.
    """
    blocks = [b for b in text_blocks(page or "") if not b.aside]
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    beside = beside_main_text(blocks, smoothed(np.array([ratios[b.path] for b in blocks])))
    blocks = [b for b in blocks if beside.isdisjoint(b.named)]
    if not blocks:
        return ""
    ratios = path_ratios(blocks)
    scores = smoothed(np.array([ratios[b.path] for b in blocks]))
    totals: dict[str, float] = defaultdict(float)
    for block, score in zip(blocks, scores):
        totals[section_of(block.path)] += score * len(block.text)
    best = max(totals, key=totals.__getitem__)
    elsewhere = np.inf if {"article", "main"} & set(best.split("/")) else scores.mean()
    section = [b for b in blocks if section_of(b.path).startswith(best)]
    least = np.average([ratios[b.path] for b in section], weights=[len(b.text) for b in section]) / 2
    by_path: dict[str, list[Block]] = defaultdict(list)
    for block in section:
        by_path[block.path].append(block)
    linked = {path for path, own in by_path.items() if mostly_links(own)}
    kept: list[str] = []
    for path, neighbours in groupby(zip(blocks, scores), lambda x: x[0].path):
        run, last = list(neighbours), path.rpartition("/")[2]
        if not section_of(path).startswith(best):
            kept += [b.text for b, score in run if score >= elsewhere]
        elif (HEADING.match(last) or ratios[path] >= least or last not in ("div", "section")
              and not (path in linked and mostly_links(b for b, _ in run))):
            kept += [b.text for b, _ in run]
    return "\n".join(kept)


def mostly_links(blocks: Iterable[Block]) -> bool:
    return sum(2 * b.unlinked - len(b.text) for b in blocks) < 0


@functools.lru_cache(maxsize=1024)
def section_of(path: str) -> str:
    """The part of a tag path that holds the content a block belongs to."""
    tags = path.split("/")
    for name in ("article", "main"):
        if name in tags:
            return "/".join(tags[:tags.index(name) + 1])
    return "/".join(tags[:-1])


def extract_pages(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` without its ``page`` column, with ``text`` and ``n_chars`` (code points).

    A null, empty or textless page has an empty text. Each page is read whole, on its own.
    """
    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in column.to_pylist()], pa.string())

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (page, "text", "n_chars")]
    return (pages.select(*others, extracted(F.col(f"`{page}`")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
