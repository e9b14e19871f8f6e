"""Main text of web pages by line-block distribution.

Markup is stripped to one line per block of text. Lengths of article text are
summed over a sliding window of lines; the text surges where a window's sum
rises above a threshold and dives where it falls below. The article reaches from
the first surge to the last dive, and on to the next menu, advert or the like on
both sides. Pages that mark their article are read by their markup.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

# A quotation mark opens a value only right behind an equals sign; elsewhere it is a character like any other.
_ATTRIBUTES = r"(?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=(?!\s*[\"']))*"
_PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|object|canvas)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    rf"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CONTENT_TAGS = frozenset(["article", "main"])
_OTHER_TAGS = frozenset("nav footer aside form button select menu dialog head search".split())
#: Words in class, id or role that mark what isn't the article.
_OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies discussion "
    "disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification overlay paywall popup promo promotion "
    "recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
#: Words that leave a name's meaning as it is: ad-box-2 is an ad, but notice-period is no notice.
_NEUTRAL_NAMES = frozenset(
    "area bar block body bottom box btn button buttons card center container content desktop float footer form group header holder icon icons inline inner "
    "item items label large left link links list main medium message mobile module outer panel post posts right row section site slot small sticky text top "
    "unit user widget wrap wrapper".split()
)
#: Words that articles use for sections of their own.
_SECTION_NAMES = frozenset(["discussion"])
#: Classes that tell what a page has or lacks, such as has-sidebar; they don't describe the element itself.
_PAGE_STATE = re.compile(r"\b(?:has|have|no|with|without)[-_][\w-]+", re.I)
_CONTENT_NAMES = frozenset("article articlebody content entry main maincontent post story".split())


@dataclass
class Line:
    """One block of text, and how many of its characters count as article text."""

    text: str
    weight: int
    in_content: bool
    #: It stands in an article or main element inside a form or an element named like a sidebar.
    wrapped: bool = False
    #: A menu, an advert or the like stands right before it.
    apart: bool = False


@dataclass
class _Wrapper:
    """A form, or an element named like something else than the article, which may yet hold the page."""

    at: int
    layout: bool
    weight: int = 0
    titled: bool = False


@dataclass
class _Open:
    tag: str
    other: bool
    content: bool
    link: bool
    #: Nothing inside can be the article: a menu, a footer, a hidden element.
    closed: bool = False
    wrapped: bool = False
    wrappers: tuple[_Wrapper, ...] = ()


def _described(tag: str, attributes: str, above: _Open, at: int, page_wrappers: frozenset[int]) -> _Open:
    """What an element is, by its tag, names and the element around it."""
    values = [_PAGE_STATE.sub(" ", m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes)]
    names = {word for value in values for word in re.split(r"[^a-z0-9]+", value)}
    if tag in ("html", "body"):  # their classes describe the whole page
        return _Open(tag, False, above.content, above.link)
    closed = above.closed or tag in _OTHER_TAGS and tag != "form" or tag == "header" and not above.content or bool(_HIDDEN.search(attributes))
    if above.content:
        # An article's own parts may have such words in their names; all of the name has to fit.
        parts = [set(re.findall(r"[a-z]+", name)) for value in values for name in value.split()]
        fitting = any(part & _OTHER_NAMES - _SECTION_NAMES and part <= _OTHER_NAMES | _NEUTRAL_NAMES for part in parts)
    else:
        fitting = not _OTHER_NAMES.isdisjoint(names)
    named = tag == "form" or fitting or "header" in names and not above.content
    wrappers = above.wrappers
    if named and not closed:
        wrappers = (*wrappers, _Wrapper(at, tag == "form" or not names.isdisjoint(("form", "sidebar"))))
        named = at not in page_wrappers
    wrapped = above.wrapped or above.other and not closed and not named and tag in _CONTENT_TAGS
    other = closed or named or above.other and (above.wrapped or not wrapped)
    content = above.content or (not other and (tag in _CONTENT_TAGS or tag in ("div", "section", "td") and not _CONTENT_NAMES.isdisjoint(names)))
    return _Open(tag, other, content, above.link or tag == "a", closed, wrapped, wrappers)


def lines_of(page: str) -> list[Line]:
    """Strip a page's markup to one line per block of text.

    Text of menus, page headers, footers, adverts, forms and the like is left
    out, and link text outside the article weighs nothing. A form or sidebar
    with most of the page's text holds the page and is read like any other
    element; so is an element with another such name if the page's title or
    main element is in it too. Articles inside other forms and the like count
    if they hold more text than the rest of the page, and none is marked there.
    """
    lines, wrappers, weight = _read_lines(page, frozenset())
    if around := frozenset(w.at for w in wrappers if 2 * w.weight > weight and (w.layout or w.titled)):
        lines = _read_lines(page, around)[0]
    outside = [line for line in lines if not line.wrapped]
    wrapped = sum(line.weight for line in lines if line.wrapped)
    if wrapped <= sum(line.weight for line in outside) or any(line.in_content and line.weight for line in outside):
        return outside
    return lines


def _read_lines(page: str, page_wrappers: frozenset[int]) -> tuple[list[Line], list[_Wrapper], int]:
    """All lines, the elements that may wrap the page, and the weight of all text that may be the article."""
    lines: list[Line] = []
    wrappers: list[_Wrapper] = []
    whole = 0
    stack = [_Open("", False, False, False)]
    pieces: list[str] = []
    weight = 0
    apart = False

    def end_line(element: _Open) -> None:
        nonlocal weight, apart
        if text := " ".join(html.unescape("".join(pieces)).split()):
            lines.append(Line(text, min(weight, len(text)), element.content, element.wrapped, apart))
            apart = False
        pieces.clear()
        weight = 0

    at = 0
    for part in _PART.finditer(page + "<hr>"):
        top = stack[-1]
        if text := page[at : part.start()]:
            if not top.closed and not top.link:
                size = len("".join(text.split()))
                whole += size
                for wrapper in top.wrappers:
                    wrapper.weight += size
            if top.other:
                if text.strip():
                    pieces.append(" ")
                    apart = apart or not weight  # a button or the like inside a line separates nothing
            else:
                pieces.append(text)
                weight += 0 if top.link and not top.content else len("".join(text.split()))
        at = part.end()
        if not (tag := (part["tag"] or "").lower()):
            continue
        if tag in _BLOCKS:
            end_line(top)
        elif tag == "br":
            pieces.append(" ")
        if part["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            # An inline end tag doesn't close a block that was opened after it.
            if depth and (tag in _BLOCKS or all(e.tag not in _BLOCKS for e in stack[depth:])):
                del stack[depth:]
        elif tag not in _EMPTY:
            if tag == "body":
                del stack[1:]
            elif tag == "p" or tag in _BLOCKS and stack[-1].tag == "p":
                while len(stack) > 1 and (stack[-1].tag == "p" or stack[-1].tag not in _BLOCKS and any(e.tag == "p" for e in stack)):
                    stack.pop()
            elif tag == "li" and stack[-1].tag == "li":
                stack.pop()
            above = stack[-1]
            stack.append(_described(tag, part["attributes"], above, part.start(), page_wrappers))
            wrappers += stack[-1].wrappers[len(above.wrappers) :]
            if tag in ("h1", "main"):
                for wrapper in stack[-1].wrappers:
                    wrapper.titled = True
    return lines, wrappers, whole


def main_text(page: str, window: int = 3, least: int = 80) -> str:
    """The article's lines, joined by line feeds.

    Where the page marks its article, all marked lines with text are kept.
    Elsewhere a window of lines must hold ``least`` characters to be part of the
    article; if none does, the page's few lines are all kept. Short lines inside
    the article or next to it are kept too.
    """
    lines = lines_of(page)
    if any(line.in_content and line.weight for line in lines):
        return "\n".join(line.text for line in lines if line.in_content and line.weight)
    weights = [line.weight for line in lines]
    surging = [i for i in range(len(lines)) if sum(weights[max(0, i - window // 2) : i + window // 2 + 1]) >= least]
    first, last = (surging[0], surging[-1]) if surging else (0, len(lines) - 1)
    while first > 0 and not lines[first].apart and weights[first - 1]:
        first -= 1
    while last + 1 < len(lines) and not lines[last + 1].apart and weights[last + 1]:
        last += 1
    return "\n".join(line.text for line in lines[first : last + 1] if line.weight)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the article of every page from its whole html.

    Returns one row per input row: ``id_col``, ``url_col``, ``text`` (empty if
    there is none) and ``n_chars``. Null html counts as empty; repeated rows are
    answered one by one. An empty table gives no rows; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], [id_col, url_col, "text", "n_chars"]
            )

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars bigint")
