"""Main text of web pages, by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass judges each block
by its length, its share of stop words and its share of link text.  Side elements
such as navigation are left out; an article element is a hint in favour of its blocks,
unless most of the running text stands elsewhere, as with a teaser.  Short blocks that stay open take the verdict
of the nearest decided blocks in the second pass.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagekit.llm.quality_rules import STOP_WORDS

GOOD, BAD, OPEN = 1, -1, 0
SHORT_CHARS = 70
LONG_CHARS = 200
MOST_LINKS = 0.35

_STOP = frozenset(STOP_WORDS)
_UNSHOWN = "script|style|noscript|template|svg|math|iframe|object|textarea|select|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSHOWN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I
)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NESTED = frozenset("div section nav header footer aside form article main menu dialog ul ol table head figure details fieldset button".split())
_ASIDE = frozenset("nav footer aside menu dialog head button fieldset".split())
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert sidebar aside comment comments "
    "reply replies respond disqus menu nav navbar navigation breadcrumb breadcrumbs footer header masthead topbar share sharing social related recommended "
    "newsletter subscribe subscription signup login popup modal overlay widget pagination pager toolbar complementary contentinfo search".split()
)


_THREAD_NAMES = frozenset("comment comments reply replies respond disqus".split())


@dataclass
class _Mark:
    """An element that its name, or being a form, marks as a side element; ``first`` to ``end`` are its blocks."""

    parent: int
    first: int
    thread: bool
    end: int = -1


def _aside_names(tag: str, attributes: str) -> set[str]:
    if "=" not in attributes or tag in ("article", "main", "body"):
        return set()
    names = " ".join(m[1].strip("\"'") for m in _NAMES.finditer(attributes))
    return set(re.split(r"[^a-z]+", names.lower())) & _ASIDE_NAMES


def _running(text: str, linked: int, article: bool, aside: bool) -> int:
    """Characters of a block that count as running text: paragraphs, and in an article shorter lines too."""
    return len(text) if not aside and (article or len(text) >= SHORT_CHARS) and linked <= MOST_LINKS * len(text) else 0


def _side_marks(blocks: list[tuple[str, int, bool, bool]], inner: list[int], marks: list[_Mark]) -> list[bool]:
    """Which marks hold: not those of wrappers around most of the page's running text, or around its article.

    ``inner``: the innermost mark around each block, -1 for none.  A thread of comments
    may be longer than the text that it follows, so it does not count as running text.
    """
    size = np.array([_running(*b) for b in blocks], np.int64)
    in_article = np.array([b[2] and not b[3] for b in blocks], bool)
    # The first running text that stands beside a mark, in one of the elements around it.
    own = [len(blocks)] * (len(marks) + 1)
    for i in np.flatnonzero(size)[::-1].tolist():
        own[inner[i]] = i
    beside: list[int] = []
    for m in marks:
        beside.append(min(own[m.parent], beside[m.parent] if m.parent >= 0 else len(blocks)))
    opening = int(np.argmax(in_article)) if in_article.any() else -1
    threads = [m.thread and not m.first <= opening < m.end and (opening >= 0 or beside[k] < m.first) for k, m in enumerate(marks)]
    for m, thread in zip(marks, threads):
        if thread:
            size[m.first : m.end] = 0
    text, article = np.append(0, np.cumsum(size)), np.append(0, np.cumsum(size * in_article))
    leads = 4 * article[-1] >= text[-1]

    def wraps(m: _Mark) -> bool:
        held, of_article = text[m.end] - text[m.first], article[m.end] - article[m.first]
        # Next to a very short article, one long advertisement is most of the text.
        most = 2 * held > text[-1] and (of_article == article[-1] or held >= LONG_CHARS)
        return most or (leads and 2 * of_article > article[-1])

    return [thread or not wraps(m) for m, thread in zip(marks, threads)]


def page_blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """Text blocks in page order: text, characters of it in links, inside an article, inside a side element."""
    blocks, pieces, linked = [], [], 0
    stack: list[tuple[str, bool, bool, int]] = []
    marks: list[_Mark] = []
    inner: list[int] = []
    article, aside, mark = False, False, -1
    in_link, in_title, at = False, False, 0

    def flush() -> None:
        nonlocal pieces, linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((text, linked, article, aside))
            inner.append(mark)
        pieces, linked = [], 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            raw = html.unescape(raw)
            pieces.append(raw)
            # An article's title often links to the article itself.
            linked += len(raw.strip()) if in_link and not in_title else 0

    for found in _TOKEN.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            in_link = not found[2] if tag == "a" else in_link
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        in_link, in_title = False, article and tag == "h1" and not found[2]
        if tag not in _NESTED or found[4].endswith("/"):
            continue
        if not found[2]:
            stack.append((tag, article, aside, mark))
            article = article or tag in ("article", "main")
            aside = aside or tag in _ASIDE or (tag == "header" and not article)
            names = set() if aside else _aside_names(tag, found[4])
            if names or (tag == "form" and not aside):
                marks.append(_Mark(mark, len(blocks), not _THREAD_NAMES.isdisjoint(names)))
                mark = len(marks) - 1
        elif any(s[0] == tag for s in stack):
            while True:
                name, article, aside, outer = stack.pop()
                while mark != outer:
                    marks[mark].end, mark = len(blocks), marks[mark].parent
                if name == tag:
                    break
    add(page[at:])
    flush()
    if not marks:
        return blocks
    for m in marks:
        m.end = len(blocks) if m.end < 0 else m.end
    side = _side_marks(blocks, inner, marks)
    for k, m in enumerate(marks):
        side[k] = side[k] or (m.parent >= 0 and side[m.parent])
    return [(text, linked, article, aside or (k >= 0 and side[k])) for (text, linked, article, aside), k in zip(blocks, inner)]


def _by_text(text: str, linked: int) -> int:
    """The verdict by length, links and stop words alone."""
    if linked > MOST_LINKS * len(text):
        return BAD
    if len(text) < SHORT_CHARS:
        return BAD if linked else OPEN
    words = re.findall(r"\w+", text.lower())
    stop = sum(w in _STOP for w in words) / max(1, len(words))
    if stop >= 0.2:
        return GOOD
    return OPEN if stop >= 0.1 or len(text) < LONG_CHARS else BAD


def _articles_lead(blocks: list[tuple[str, int, bool, bool]]) -> bool:
    """Whether articles hold at least half of the running text, so that they are no mere teasers."""
    running = [(_running(*b), b[2]) for b in blocks]
    return 2 * sum(n for n, article in running if article) >= sum(n for n, _ in running)


def _first_pass(text: str, linked: int, hint: bool, aside: bool) -> int:
    if aside:
        return BAD
    verdict = _by_text(text, linked)
    # The hint makes up for few stop words or little text, but not for many links.
    return min(GOOD, verdict + 1) if hint and linked <= MOST_LINKS * len(text) else verdict


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by line breaks.  Null, empty and textless pages give an empty text."""
    blocks = page_blocks(page or "")
    lead = _articles_lead(blocks)
    first = [_first_pass(text, linked, lead and article, aside) for text, linked, article, aside in blocks]
    decided = [i for i, x in enumerate(first) if x != OPEN]
    kept, left = [], -1
    for i, verdict in enumerate(first):
        if verdict == OPEN:
            before = decided[left] if left >= 0 else None
            after = decided[left + 1] if left + 1 < len(decided) else None
            # A side element next to an article says nothing about the article's first or last block.
            near = [j for j in (before, after) if j is not None and not (lead and blocks[i][2] and blocks[j][3])]
            # The nearer neighbour decides; at equal distance both must be good.
            least = min((abs(i - j) for j in near), default=0)
            verdict = min((first[j] for j in near if abs(i - j) == least), default=GOOD)
        else:
            left += 1
        if verdict == GOOD:
            kept.append(blocks[i][0])
    return "\n".join(kept)


def extracted(pages: DataFrame, source: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([main_text(x.as_py()) for x in column], pa.string())

    return pages.withColumn(into, F.arrow_udf(extract, "string")(F.col(source)))
