"""Main text of web pages, by containers on which the pages of a host agree.

Pages of one host share a template.  Every page proposes the container that
holds nearly all of its running text, named by a path of tags and classes
without numbers.  The path with the most votes on a host is then used for all
of its pages where it covers the main text; other pages use their own proposal.

Menus, page headers, footers, sidebars, notices, adverts, forms, reader
comments, scripts and styles never count as text.  Within a block, white space
becomes one space; blocks are joined by a line break in page order.

A null or empty page has empty text.  Pages without a host vote together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslane.llm.staging import staged

# A comment, an element whose content is never page text, a tag, or the rest of a broken tag.
# A tag that is never closed goes on to the end of the page, as in browsers.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|iframe|svg|select|button|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("html body main article section div td center".split())
ARTICLES = frozenset("main article".split())
ASIDES = frozenset("nav header footer aside form menu dialog".split())

# Classes, ids and roles of parts that are not the article.  "site-footer" is one, "has-sidebar" is not.
ASIDE_NAME = re.compile(
    r"(?!(?:has|no|with|without|is|not|hide|show)[_-])(?:[\w-]*[_-])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|aside|complementary|nav|navbar|navigation|menu"
    r"|breadcrumbs?|header|masthead|footer|contentinfo|comments?|disqus|replies|respond|cookies?|consent|notice|alert"
    r"|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|related|recommended|pagination|widget)"
    r"(?:[_-](?:left|right|top|bottom|inner|outer|wrap|wrapper|container|area|section|list|box|bar|form|links|posts|\d+))*",
    re.IGNORECASE,
)
HEADER_NAME = re.compile(r"(?:[\w-]*[_-])?header", re.IGNORECASE)
ARTICLE_HEADER_NAME = re.compile(r"(?:entry|post|article|story|content|page|section)[_-]header", re.IGNORECASE)
ARTICLE_NAMES = frozenset("article post entry hentry story".split())
RUNNING_CHARS = 30
MAX_DEPTH = 512  # Containers nested deeper share one path, as in browsers.


class Part(NamedTuple):
    """A text block, the path of the containers around it, its characters outside links, and whether it is a heading."""

    path: str
    text: str
    weight: int
    heading: bool


class Element(NamedTuple):
    """An open container: ``article`` numbers the innermost article around it, ``asides`` the parts named like menus."""

    tag: str
    path: str
    skipped: bool
    in_article: bool
    article: int
    asides: tuple[int, ...]


def text_parts(html: str) -> list[Part]:
    """Text blocks outside menus and the like.

    A part named like a menu still counts if it holds most of the page's
    largest article, or of all text on a page without articles.
    """
    parts: list[tuple[Part, int, tuple[int, ...]]] = []
    words: list[str] = []
    linked: list[str] = []
    stack = [Element("", "", False, False, 0, ())]
    opened: Counter[str] = Counter()
    in_link = False

    def end_block(heading: bool = False) -> None:
        text = " ".join("".join(words).split())
        if text:
            weight = max(0, len(text) - len(" ".join("".join(linked).split())))
            parts.append((Part(stack[-1].path, text, weight, heading), stack[-1].article, stack[-1].asides))
        words.clear()
        linked.clear()

    def add(text: str) -> None:
        if not stack[-1].skipped:
            words.append(unescape(text))
            if in_link:
                linked.append(words[-1])

    at = 0
    for number, found in enumerate(MARKUP.finditer(html), 1):
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            if tag == "br":
                words.append(" ")
            elif tag == "a":
                in_link = not found[2]
            continue
        end_block(heading=bool(found[2]) and tag in ("h1", "h2"))
        if tag not in CONTAINERS and tag not in ASIDES:
            continue
        in_link = False  # Anchors are often left open.
        if found[2]:
            while opened[tag]:
                last = stack.pop().tag
                opened[last] -= 1
                if last == tag:
                    break
            continue
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(found[4])} if found[4] else {}
        tokens = " ".join(names.values()).split()
        _, path, skipped, in_article, article, asides = stack[-1]
        if tag in ASIDES:
            skipped = skipped or not (tag == "header" and in_article)
        elif tag not in ARTICLES and tag not in ("html", "body"):
            kept = lambda name: ARTICLE_HEADER_NAME.fullmatch(name) or (in_article and HEADER_NAME.fullmatch(name))
            if len(stack) <= MAX_DEPTH and any(ASIDE_NAME.fullmatch(name) and not kept(name) for name in tokens):
                asides = (*asides, number)
        if tag in ARTICLES:
            article = number
        in_article = in_article or tag in ARTICLES or not ARTICLE_NAMES.isdisjoint(tokens)
        kind = re.sub(r"\d+", "", names.get("class", "").split(" ")[0])
        if len(stack) <= MAX_DEPTH:
            path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
        opened[tag] += 1
        stack.append(Element(tag, path, skipped, in_article, article, asides))
    add(html[at:])
    end_block()
    return _without_asides(parts)


def _without_asides(parts: list[tuple[Part, int, tuple[int, ...]]]) -> list[Part]:
    if not any(asides for _, _, asides in parts):
        return [part for part, _, _ in parts]
    articles: Counter[int] = Counter()
    for part, article, _ in parts:
        articles[article] += len(part.text) if article else 0
    largest = max(articles, key=lambda article: articles[article])
    main = [(len(part.text), asides) for part, article, asides in parts if not articles[largest] or article == largest]
    held: Counter[int] = Counter()
    for size, asides in main:
        held.update(dict.fromkeys(asides, size))
    half = sum(size for size, _ in main) / 2
    return [part for part, _, asides in parts if all(held[aside] > half for aside in asides)]


def _inside(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def _is_running(part: Part) -> bool:
    """Whether a block reads like a sentence or more, and is mostly not links."""
    return part.weight >= RUNNING_CHARS and 2 * part.weight >= len(part.text)


def main_container(parts: list[Part]) -> str | None:
    """Path of the smallest container with nearly all running text, widened to the whole article that holds it.

    Without an article element, it is widened until no running text lies
    outside, and further while the container around it has text or a heading of
    its own, such as a title.  Only lists of links and short notes are cut off.
    """
    if not parts:
        return None
    direct: Counter[str] = Counter()
    only_links = not any(part.weight for part in parts)
    for part in parts:
        direct[part.path] += len(part.text) if only_links else part.weight
    size: Counter[str] = Counter()
    for path, weight in direct.items():
        steps = path.split("/")
        for depth in range(1, len(steps) + 1):
            size["/".join(steps[:depth])] += weight
    best = max((path for path in size if size[path] >= 0.8 * size[""]), key=lambda path: (path.count("/"), size[path], path))
    steps = best.split("/")
    for depth, step in enumerate(steps):
        if step.split(".")[0] in ARTICLES:
            return "/".join(steps[: depth + 1])
    while not all(_inside(part.path, best) for part in parts if _is_running(part)):
        best = best.rpartition("/")[0]
    steps = best.split("/")
    for depth in range(len(steps) - 1, 0, -1):
        around = "/".join(steps[:depth])
        if steps[depth - 1].split(".")[0] in ("", "html", "body"):
            break
        if any(p.path == around or (p.heading and _inside(p.path, around) and not _inside(p.path, best)) for p in parts):
            best = around
    return best


def text_within(parts: list[Part], container: str | None) -> str:
    """Text of the blocks in ``container`` if it covers the page's whole main text, else in the page's own main container."""
    own = main_container(parts)
    if own is None:
        return ""
    lost = lambda part: _inside(part.path, own) and not _inside(part.path, container)
    if container is None or not any(_inside(part.path, container) for part in parts) or any(map(lost, parts)):
        container = own
    return "\n".join(part.text for part in parts if _inside(part.path, container))


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit(""))


def host_containers(pages: DataFrame) -> DataFrame:
    """``host`` and ``container``, the path most of its pages propose (the first in order on a tie)."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [main_container(text_parts(html or "")) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(best, pa.string())], ["host", "container"])

    proposed = pages.select(_host(F.col("url")).alias("host"), "html").mapInArrow(propose, "host string, container string")
    votes = proposed.where("container is not null").groupBy("host", "container").agg((-F.count(F.lit(1))).alias("votes"))
    best = votes.groupBy("host").agg(F.min(F.struct("votes", "container")).alias("best"))
    return best.select("host", "best.container")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``."""
    winners = staged(host_containers(pages), "host-containers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("html").to_pylist(), batch.column("container").to_pylist())
            text = pa.array([text_within(text_parts(html or ""), container) for html, container in rows], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")).join(winners, "host", "left")
    return rows.select("page_id", "url", "html", "container").mapInArrow(extract, "page_id long, url string, text string")
