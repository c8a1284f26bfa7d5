"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of one site share their template. Pages are sorted by host and URL path,
so that a page's neighbour is the one with the nearest address; the text lines
of both are aligned by their longest common subsequence, and the lines they
share outside the article are deleted. What the template fills with changing
text, such as menus and adverts, is told from its elements and class names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# As in a browser, markup without an end goes on to the end of the page. So every match succeeds at once, however broken a page is.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(script|style|noscript|template|iframe|textarea|title|svg)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^>"'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

#: Elements that begin and end a block of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td "
                   "tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select".split())
#: Words in class names, ids and roles of parts that hold no main text.
OUTSIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                          "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
                          "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar "
                          "widget complementary contentinfo search".split())
#: Words that such names are made up with.
PART_NAMES = frozenset("area article articles bar block bottom box button buttons container content entry form heading icons inline inner "
                       "item items js left link links list media outer page panel post posts right section site slot story this title "
                       "top unit wp wrap wrapper".split())
#: Elements whose id and label are often made from a title.
TITLED = frozenset("section h2 h3 h4 h5 h6".split())
_ENDS_PARAGRAPH = BLOCKS - {"body", "html"}


class Line(NamedTuple):
    """A block's text, and whether it lies in an article."""

    text: str
    in_article: bool


def _is_outside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in OUTSIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main", "h1") or not attributes:
        return False
    names = [(kind.lower(), (a or b or c).lower()) for kind, a, b, c in _NAMES.findall(attributes)]
    if not in_article:
        return any(not OUTSIDE_NAMES.isdisjoint(_WORDS.findall(name)) for _, name in names)
    # an article may write about such parts: there, a name must consist of these words alone
    for kind, name in names:
        if kind in ("id", "aria-label") and tag in TITLED:
            continue
        for one in name.split() if kind in ("class", "role") else [name]:
            words = set(_WORDS.findall(one))
            if words & OUTSIDE_NAMES and words <= OUTSIDE_NAMES | PART_NAMES:
                return True
    return False


def text_lines(html: str | None) -> list[Line]:
    """The blocks of a page that may be main text, white space as single spaces."""
    html = html or ""
    lines: list[Line] = []
    words: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, outside, in an article
    n_open: Counter[str] = Counter()
    outside = in_article = False

    def end_block() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            lines.append(Line(text, in_article))

    def close_to(depth: int) -> None:
        nonlocal outside, in_article
        n_open.subtract(tag for tag, _, _ in open_tags[depth:])
        del open_tags[depth:]
        _, outside, in_article = open_tags[-1] if open_tags else ("", False, False)

    at = 0
    for m in _MARKUP.finditer(html):
        if not outside and m.start() > at:
            words.append(unescape(html[at:m.start()]))
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "br":
            words.append(" ")
        if tag in BLOCKS:
            end_block()
        if m[2]:
            if n_open[tag] > 0:
                close_to(next(d for d in range(len(open_tags) - 1, -1, -1) if open_tags[d][0] == tag))
        elif tag not in VOID and not m[4].endswith("/"):
            if tag in _ENDS_PARAGRAPH and n_open["p"] > 0:  # an open paragraph ends where the next block begins
                for depth in range(len(open_tags) - 1, -1, -1):
                    if open_tags[depth][0] == "p":
                        close_to(depth)
                        break
                    if open_tags[depth][0] in BLOCKS:
                        break
            outside = outside or _is_outside(tag, m[4], in_article)
            in_article = in_article or tag in ("article", "main")
            open_tags.append((tag, outside, in_article))
            n_open[tag] += 1
    if not outside:
        words.append(unescape(html[at:]))
    end_block()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """The places in ``a`` that lie on a longest common subsequence with ``b``.

    Row i of the table holds, as bits, the places of ``b`` where the best
    length rises when the first i lines of ``a`` are aligned.
    """
    places: dict[str, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    full = (1 << len(b)) - 1
    row, rows = full, []
    for x in a:
        rows.append(row)
        match = row & places.get(x, 0)
        row = (row + match | row - match) & full
    rows.append(row)
    shared, j = set(), len(b)

    def best(i: int, j: int) -> int:
        return j - (rows[i] & (1 << j) - 1).bit_count()

    for i in range(len(a) - 1, -1, -1):
        if best(i, j) == best(i + 1, j):
            continue
        while best(i + 1, j - 1) == best(i + 1, j):
            j -= 1
        shared.add(i)
        j -= 1
    return shared


def main_text(own: list[Line], neighbour: list[Line] | None) -> str:
    """A page's text without the lines that it shares with its neighbour outside the article."""
    if any(x.in_article for x in own):
        own = [x for x in own if x.in_article]
    elif neighbour:
        shared = shared_lines([x.text for x in own], [x.text for x in neighbour])
        size = sum(len(x.text) for x in own)
        if sum(len(own[i].text) for i in shared) * 2 < size:  # else it is another copy of the same article
            own = [x for i, x in enumerate(own) if i not in shared]
    return "\n".join(x.text for x in own)


def _extract(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Texts of pages in address order; each is compared with the page before, or after for a host's first."""
    before, waiting, rows = None, None, []

    def finish(page: dict, neighbour: list[Line] | None) -> None:
        rows.append({"page": page["page"], "url": page["url"], "text": main_text(page["lines"], neighbour)})

    for batch in batches:
        for page in batch.to_pylist():
            page["lines"] = text_lines(page.pop("html"))
            if waiting:
                finish(waiting, page["lines"] if page["host"] == waiting["host"] else None)
                waiting = None
            if before and before["host"] == page["host"]:
                finish(page, before["lines"])
            else:
                waiting = page
            before = page
            if len(rows) >= 500:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
    if waiting:
        finish(waiting, None)
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and the main text of every page.

    Blocks are in page order, one a line, with character references decoded.
    A null, empty or textless page has an empty text. Pages with a null URL are
    compared with each other. Pages are dealt out by ranges of addresses, so a
    very large host is spread over many tasks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    url = F.lower(F.coalesce(F.col(url_col), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1).alias("host"),
                        F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1).alias("path"))
    kind = rows.select("page", "url", F.lit("").alias("text")).schema
    schema = to_arrow_schema(kind)
    done = (rows.repartitionByRange("host", "path", "page").sortWithinPartitions("host", "path", "page").drop("path")
            .mapInArrow(lambda batches: _extract(batches, schema), kind))
    return done.select(F.col("page").alias(id_col), F.col("url").alias(url_col), "text")
