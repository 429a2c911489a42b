"""The main text of web pages by their best-scoring region.

A page is a row of words and tags. Words of content score positive, tags and the words of
menus, notices and the like negative; the stretch with the highest total is the article. One
linear scan finds it. The weights come from pages that mark their article themselves with an
``article`` or ``main`` element, and then serve pages that do not.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where markup begins: a comment, a declaration, or a tag with its name.
_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-z][^\s/>]*))", re.IGNORECASE)

# Within a tag: where a value in quotes begins, or the tag ends.
_VALUE_OR_END = re.compile(r"=\s*([\"'])|>")

# Elements whose content is no text. An unclosed one ends with the page, as does a comment.
NO_TEXT = frozenset(
    "script style noscript template svg iframe object select textarea annotation annotation-xml".split()
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Elements that only mark text within a block, and those that have no end tag.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr img "
    "math maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MARKED = frozenset(("article", "main"))
NEVER_ASIDE = MARKED | {"html", "body"}

# Elements, and words in class, id or role, that do not hold the article's own text. Forms and
# elements known by such words may still be wrapped around all of it.
ASIDE = frozenset("head title nav header footer aside form button menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|"
    r"masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

# Class names such as no-sidebar tell of something else on the page, not of the element.
MODIFIERS = re.compile(r"(?<![\w-])(?:no|has|with|without|hide|show)[_-][\w-]+", re.IGNORECASE)

# What readers wrote, or other articles, may well be longer than the article.
OTHERS_TEXT = re.compile(r"comment|disqus|related|replies|respond", re.IGNORECASE)

# Pages to learn from, on average.
TRAINING_PAGES = 2000

# A negative word or tag counts this much of a positive one, so that a notice within an article
# does not outweigh what follows it.
NEGATIVE = 0.02


def _tag_end(html: str, at: int, last: int, quotes: set[str]) -> int:
    """Where the tag ends whose name ends at ``at``; ``last`` is the last ``>`` of the page.

    A value in quotes may hold a ``>``. A quote that is never closed is an ordinary character and
    leaves ``quotes``, so that no later tag looks for its end again.
    """
    while True:
        found = _VALUE_OR_END.search(html, at)
        at = found.end()
        if found[1] is None:
            return at
        if found[1] in quotes:
            closed = html.find(found[1], at)
            if 0 <= closed < last:
                at = closed + 1
            else:
                quotes.remove(found[1])


def markup(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """All markup in one pass: where it starts and ends, whether it is an end tag, name and attributes.

    What has no text to it comes with an empty name. A ``<`` after the last ``>`` is text.
    """
    last, quotes = html.rfind(">"), {'"', "'"}
    found = _MARKUP.search(html)
    while found and (found.start() < last or found[0] == "<!--"):
        name = (found[2] or "").lower()
        if found[0] == "<!--":
            end = html.find("-->", found.end())
            end = end + 3 if end >= 0 else len(html)
        elif not name:
            end = html.find(">", found.end()) + 1
        else:
            end = _tag_end(html, found.end(), last, quotes)
            if name in NO_TEXT and not found[1]:
                close = re.compile(rf"</{name}(?![^\s/>])[^>]*>?", re.IGNORECASE).search(html, end)
                end, name = close.end() if close else len(html), ""
        yield found.start(), end, bool(found[1]), name, html[found.end() : end - 1] if name else ""
        found = _MARKUP.search(html, end)


class Part:
    """A stretch of text or a tag, with the element around it."""

    __slots__ = ("kind", "text", "aside", "marked", "element")

    def __init__(self, kind: str, text: str | None, marked: bool, element: Element):
        self.kind, self.text, self.aside, self.marked, self.element = kind, text, element.aside, marked, element


class Element:
    """An open element: what its tag says, and how much of the page's content it holds.

    ``level`` is 2 within ``main``, 1 within ``article``, -1 within a sure aside, else 0.
    ``suspect`` elements are asides unless they turn out to hold most of the content. Elements are
    numbered in page order: those within one have the numbers after its own up to ``last``.
    """

    __slots__ = (
        "tag", "around", "number", "last", "marked", "level", "sure", "suspect", "others_text", "titled", "words", "kind", "aside"
    )

    def __init__(self, tag: str, around: Element | None, attributes: str = "", number: int = 0):
        self.tag, self.around, self.titled, self.words = tag, around, False, 0
        self.number = self.last = number
        outer_marked, outer_level = (around.marked, around.level) if around else (False, 0)
        self.marked = outer_marked or tag in MARKED
        self.sure = tag in ASIDE and tag != "form" and not (tag == "header" and outer_marked)
        self.suspect = tag == "form"
        self.others_text = False
        if attributes and tag not in NEVER_ASIDE:
            names = MODIFIERS.sub(" ", " ".join("".join(x) for x in _NAMES.findall(attributes)))
            if ASIDE_NAMES.search(names):
                self.suspect, self.others_text = True, OTHERS_TEXT.search(names) is not None
        own_level = 2 if tag == "main" else int(tag == "article")
        self.level = -1 if self.sure or outer_level < 0 else max(outer_level, own_level)

    def holds(self, other: Element) -> bool:
        return self.number <= other.number <= self.last

    def settle(self, content: int) -> None:
        """Decide whether this is an aside, on a page with ``content`` words of content."""
        wraps = 2 * self.words > content and (self.titled or not self.others_text)
        here = self.sure or self.suspect and not wraps
        outer = self.around
        self.aside = here or outer is not None and outer.aside
        self.kind = outer.kind if outer is not None and outer.aside else self.tag + "!" * here


def _count_content(elements: list[Element], texts: list[tuple[str, Element]]) -> int:
    """Count the words of the page's content, in all and in each element.

    Content is what ``main`` holds, or else ``article``, or else all text but links and sure asides.
    """
    level = max((element.level for _, element in texts), default=0)
    content = 0
    for text, element in texts:
        if element.level == level >= 0:
            words = len(text.split())
            element.words += words
            content += words
    for element in reversed(elements):
        if element.around is not None:
            element.around.words += element.words
    return content


def parts(html: str) -> list[Part]:
    """The page in order. Start tags without an end tag are closed by the element around them."""
    top = Element("", None)
    elements, open_elements = [top], [top]
    # Text or tag, whether it is a tag, the element around it, whether it is marked.
    found_parts: list[tuple[str, bool, Element, bool]] = []
    texts: list[tuple[str, Element]] = []
    at, link = 0, False

    def add_text(text: str) -> None:
        element = open_elements[-1]
        found_parts.append((text, False, element, element.marked))
        if not link and not text.isspace():
            texts.append((text, element))

    still_open: Counter[str] = Counter()
    for start, end, closes, tag, attributes in markup(html):
        if start > at:
            add_text(html[at:start])
        at = end
        if not tag:
            continue
        if tag == "br":
            add_text(" ")
            continue
        if tag in INLINE:
            if tag == "a":
                link = not closes
            continue
        around = open_elements[-1]
        marked = around.marked
        if closes:
            while still_open[tag]:
                closed = open_elements.pop()
                still_open[closed.tag] -= 1
                if closed.tag == tag:
                    marked = closed.marked
                    break
        else:
            if tag == around.tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                still_open[open_elements.pop().tag] -= 1
                around = open_elements[-1]
            marked = around.marked or tag in MARKED
            if tag not in VOID:
                element = Element(tag, around, attributes, len(elements))
                elements.append(element)
                open_elements.append(element)
                still_open[tag] += 1
                if tag in ("h1", "main"):
                    while element is not None and not element.titled:
                        element.titled, element = True, element.around
        found_parts.append(("<" + tag, True, around, marked))
    if at < len(html):
        add_text(html[at:])

    for element in reversed(elements[1:]):
        element.around.last = max(element.around.last, element.last)
    content = _count_content(elements, texts) if any(element.suspect for element in elements) else 0
    for element in elements:
        element.settle(content)
    return [
        Part(text, None, marked, element) if is_tag else Part(element.kind, text, marked, element)
        for text, is_tag, element, marked in found_parts
    ]


def _seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words and tags of each kind lie within and outside marked articles."""
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for html in batch.column("html").to_pylist():
            page = parts(html or "")
            if any(part.marked for part in page):
                for part in page:
                    counts[part.kind, part.marked] += 1 if part.text is None else len(part.text.split())
    kinds, marked = zip(*counts, strict=True) if counts else ((), ())
    yield pa.RecordBatch.from_arrays(
        [pa.array(kinds, pa.string()), pa.array(marked, pa.bool_()), pa.array(counts.values(), pa.int64())],
        ["kind", "marked", "n"],
    )


def learn(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights for kinds of words and tags from about ``training_pages`` pages.

    Pages without a marked article teach nothing; without any, :func:`weight` uses its defaults.
    """
    fraction = min(1.0, training_pages / max(1, pages.count()))
    rows = (
        pages.select("html")
        .sample(fraction, seed=3)
        .mapInArrow(_seen, "kind string, marked boolean, n long")
        .groupBy("kind")
        .agg(F.sum(F.col("n") * F.col("marked").cast("int")).alias("inside"), F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "kind")
        .limit(1000)  # kinds of elements; rarer ones keep their defaults
        .collect()
    )
    return {row["kind"]: log((row["inside"] + 1) / (row["n"] - row["inside"] + 1)) for row in rows}


def weight(part: Part, learned: dict[str, float]) -> float:
    """The score of one word of ``part``, or of its tag."""
    odds = learned.get(part.kind, 0.0)
    if part.text is None:
        return -NEGATIVE * (1 + max(0.0, -odds))
    if part.aside:
        return -NEGATIVE * (1 + max(0.0, -odds))
    return 1 + odds if odds >= 0 else max(-1.0, odds) * NEGATIVE


def main_text(html: str, learned: dict[str, float]) -> str:
    """The text of the best region of ``html``, blocks separated by an empty line.

    The region says which element holds the article. All of that element is returned but the
    asides in it, so links or notices near an end cost nothing. Where it is the whole page, only
    the region is.
    """
    page = parts(html)
    best = total = 0.0
    first = start = end = 0
    for at, part in enumerate(page):
        total += weight(part, learned) * (1 if part.text is None else len(part.text.split()))
        if total <= 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, first, end = total, start, at + 1
    held = [p.element for p in page[first:end] if p.text is not None and not p.aside and not p.text.isspace()]
    if held:
        holder, furthest = min(held, key=lambda e: e.number), max(held, key=lambda e: e.number)
        while not holder.holds(furthest):
            holder = holder.around
        if holder.tag not in ("", "html", "body"):
            while first and holder.holds(page[first - 1].element):
                first -= 1
            while end < len(page) and holder.holds(page[end].element):
                end += 1
    blocks, block = [], ""
    for part in page[first:end]:
        if part.text is None:
            blocks.append(block)
            block = ""
        elif not part.aside:
            block += part.text
    blocks.append(block)
    joined = (" ".join(unescape(text).split()) for text in blocks)
    return "\n\n".join(text for text in joined if text)


def extract(pages: DataFrame, learned: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    NULL and empty pages, and pages of nothing but menus and the like, give the empty text. Other
    columns are ignored. ``learned`` defaults to weights learned from ``pages``.
    """
    learned = learn(pages) if learned is None else learned

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", learned) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
