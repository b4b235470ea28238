"""Main text of web pages by the maximum-scoring run of words and tags.

A page is a sequence of words and tags.  Words score positive and tags negative,
each by where it stands, and one linear scan finds the contiguous run with the
largest sum: the place where words are dense.  The weights come from labelled
pages, those that mark up their article themselves.  Elements that never belong
to an article (menus, asides and the like) are left out of the sequence.  So are
forms and elements with names like those of adverts or comments, unless the
article is in them: names such as ``has-sidebar`` are also given to whole pages.
"""

from __future__ import annotations

import functools
import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

# Elements whose content is no text to read.
_UNREAD = frozenset("title script style noscript template svg head iframe object textarea select button canvas audio video".split())
# Elements whose content ends only with their own end tag.
_RAW = frozenset("script style textarea title noscript iframe".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav aside footer header menu dialog".split())
# Words in class, id or role that may name page furniture.
_CUES = frozenset(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist
    complementary consent contentinfo cookie cookies dialog disclaimer discussion disqus footer gdpr login menu modal
    nav navbar navigation newsletter notice notices notification pager pagination popup promo promoted promotion related
    recommendations recommended respond search share sharing sidebar signup skip social sponsor sponsored subscribe
    subscription toolbar widget widgets""".split()
)
_BLOCKS = frozenset(
    """address article aside blockquote body br center caption dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_KNOWN = _BLOCKS | _VOID | frozenset("a abbr b big cite code em font i kbd mark q s small span strike strong sub sup time tt u".split())

LEAST, MOST = 0.1, 4.0
# An element that may be furniture holds the article if it has so many times the words around it: one that shares
# a word with the names of furniture, and one with such a name.
ALIKE, NAMED = 2, 16


@dataclass
class Token:
    """A tag, or a stretch of text with ``words`` words, and where it stands."""

    feature: str
    words: int
    text: str
    block: int
    inside: bool | None
    furniture: bool


def tokens(page: str) -> list[Token]:
    """The tags and texts of ``page`` in order; character references are decoded.

    ``inside`` tells whether a token lies in the page's own article markup, and
    is None on pages without any.
    """
    out: list[Token] = []
    stack: list[tuple[str, bool, bool, int | None, int]] = []
    # Elements that may be furniture: the one around each, its own words, and how many it needs.  The first is the page.
    around, own_words, needed = [0], [0.0], [1]
    places: list[tuple[int | None, int]] = []
    block = at = 0
    end = len(page)

    def state() -> tuple[bool, bool, int | None, int]:
        """Whether text here is unread or furniture, and the innermost doubtful element around the article's markup and around here."""
        return stack[-1][1:] if stack else (False, False, None, 0)

    def add(feature: str, words: int, raw: str) -> None:
        out.append(Token(feature, words, raw, block, None, furniture))
        places.append((inside, doubtful))

    def text(raw: str) -> None:
        if unread or not raw:
            return
        raw = html.unescape(raw) if "&" in raw else raw
        link = any(s[0] == "a" for s in stack[-3:])
        words = len(raw.split())
        add("word a" if link else "word", words, raw)
        if not link and not furniture:
            own_words[doubtful] += words if inside is None else words * MOST

    while at < end:
        unread, furniture, inside, doubtful = state()
        tag = _TAG.search(page, at)
        text(page[at : tag.start() if tag else end])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            block += 1
        # Articles are written in any kind of block, whichever the labelled pages prefer.
        feature = f"tag {'block' if name in _BLOCKS else name if name in _KNOWN else 'other'}"
        if tag[1]:
            if any(s[0] == name for s in stack):
                while stack.pop()[0] != name:
                    pass
            if not unread:
                add(feature, 0, "")
            continue
        if name == "body" or name in _BLOCKS and stack and stack[-1][0] == "head":
            # The head's end tag may be left out.
            stack.clear()
            unread, furniture, inside, doubtful = state()
        if name in _BLOCKS:
            # A paragraph ends where the next block begins.
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p":
                    del stack[i:]
                if i >= len(stack) or stack[i][0] in _BLOCKS:
                    break
            unread, furniture, inside, doubtful = state()
        names = [re.findall("[a-z]+", n) for m in _NAMES.finditer(tag[3]) for n in (m[1] or m[2] or m[3] or "").lower().split()] if "=" in tag[3] else []
        own = name in ("article", "main") or any(_CUES.isdisjoint(n) and ("main" in n or "articlebody" in n) for n in names)
        plain = name == "header" and inside is not None or name in ("html", "body")
        furniture = furniture or not plain and name in _FURNITURE
        cues = [_CUES.issuperset(n) for n in names if not _CUES.isdisjoint(n)]
        if not furniture and not plain and (cues or name == "form") and name not in _VOID:
            around.append(doubtful)
            own_words.append(0.0)
            needed.append(NAMED if any(cues) else ALIKE)
            doubtful = len(around) - 1
        if own and not furniture and inside is None:
            inside = doubtful
        if not unread:
            add(feature, 0, "")
        if name in _VOID:
            continue
        if name in _RAW:
            close = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            if name != "title" or not close:
                at = close.start() if close else end
        stack.append((name, unread or name in _UNREAD, furniture, inside, doubtful))
    holding = _holding(around, own_words, needed)
    marked = any(i in holding for i, _ in places)
    for t, (i, d) in zip(out, places, strict=True):
        t.inside = i in holding if marked else None
        t.furniture = t.furniture or d not in holding
    return out


def _holding(around: list[int], words: list[float], needed: list[int]) -> set[int]:
    """The page and those of its doubtful elements that hold the article, each within the one before.

    Elements come after those ``around`` them.
    """
    most, inner = [0.0] * len(around), [0] * len(around)
    for i in range(len(around) - 1, 0, -1):
        share = max(words[i], most[i]) / needed[i]
        if share > most[around[i]]:
            most[around[i]], inner[around[i]] = share, i
    found, at = {0}, 0
    while most[at] > words[at]:
        at = inner[at]
        found.add(at)
    return found


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum; the longest of equals, empty if none is positive."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > 0 and total >= best:
            best, found = total, (start, i + 1)
    return found


def weight(token: Token, weights: dict[str, float]) -> float:
    """Score of one token: words positive, tags negative, both stronger by the page's own markup."""
    learned = weights.get(token.feature, 0.0)
    if token.words:
        each = max(LEAST, min(MOST, 1 + learned)) if token.inside is not False else -MOST
        return token.words * (MOST if token.inside else each)
    if not token.feature.startswith("tag"):
        return 0.0
    # A block with a single word that is sure to belong to an article makes up for its two tags.
    return -LEAST / 10 if token.inside else -max(LEAST, min(MOST / 2, -learned))


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the best run, blocks joined by one space."""
    kept = [t for t in tokens(page) if not t.furniture]
    start, end = best_run([weight(t, weights) for t in kept])
    blocks: dict[int, list[str]] = {}
    for t in kept[start:end]:
        blocks.setdefault(t.block, []).append(t.text)
    return " ".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))


@functools.cache
def _end_of(name: str) -> re.Pattern[str]:
    return re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>", re.IGNORECASE)


def visible_text(page: str) -> str:
    """All text that a reader of the page sees, one block a line; an element without text to read ends at its first end tag."""
    lines, line, at, endless = [], [], 0, set()
    while tag := _TAG.search(page, at):
        line.append(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if name in _BLOCKS:
            lines.append("".join(line))
            line = []
        elif name in _UNREAD and not tag[1] and name not in endless:
            if end := _end_of(name).search(page, at):
                at = end.end()
            elif name in _RAW:
                at = len(page)
            else:
                endless.add(name)
    lines.append("".join([*line, page[at:]]))
    return "\n".join(filter(None, (" ".join((html.unescape(x) if "&" in x else x).split()) for x in lines)))


def _labels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[tuple[str, bool]] = Counter()
        for page in batch.column("html").to_pylist():
            for t in tokens(page):
                if t.inside is not None and not t.furniture:
                    counts[t.feature, t.inside] += t.words or 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([f for f, _ in counts], pa.string()),
                pa.array([i for _, i in counts], pa.bool_()),
                pa.array(counts.values(), pa.int64()),
            ],
            ["feature", "inside", "n"],
        )


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Log odds of lying inside an article for words, linked words and tags, from all pages that mark theirs.

    Furniture is left out, as it is when texts are extracted.  Features are known element names, so the result is small for any input.
    """
    marked = pages.select(F.col(html_col).cast("string").alias("html")).where(F.lower("html").rlike("<(article|main)|articlebody"))
    rows = marked.mapInArrow(_labels, "feature string, inside boolean, n long").groupBy("feature", "inside").agg(F.sum("n").alias("n")).collect()
    counts = {(r["feature"], r["inside"]): r["n"] for r in rows}
    total = {i: sum(n for (_, inside), n in counts.items() if inside == i) for i in (True, False)}
    share = lambda f, i: (counts.get((f, i), 0) + 1) / (total[i] + 100)
    return {f: math.log(share(f, True) / share(f, False)) for f in {f for f, _ in counts}}


def _extracted(weights: dict[str, float]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or "", weights) for page in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return run


def extract_main_text(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The article of every page as plain text, one row per input row.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  White space within a
    block becomes one space, and blocks follow each other in page order with
    one space between.  A NULL or empty page, or one without words outside its
    furniture, has an empty text.  Other columns are not read.
    """
    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"), pages[url_col].cast("string").alias("url"), pages[html_col].cast("string").alias("html")
    )
    weights = learn_weights(rows)
    return rows.mapInArrow(_extracted(weights), "page_id long, url string, text string, n_chars long")
