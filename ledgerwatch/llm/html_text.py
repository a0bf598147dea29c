"""The main text of web pages, found by composite text density.

Every element of a page gets the number of characters per tag below it, adjusted
for links: a menu has little text outside its links and gets a low value.  The
element whose children have the greatest sum of such densities holds the article.
The least density on the way from it up to the body is the threshold that any
other part of the page must reach to count as text of the article.

Elements that are never part of an article go first, by their tag (scripts, forms,
menus) or by the words of their names (``class="ad"``, ``id="comments"``).  An element
that holds the page's heading or article keeps its text whatever its name is.  If the
densest element lies in an ``article`` or ``main`` element, the text is all of that one.

Pages without text, empty and null pages have the empty text.  Unclosed and
wrongly nested tags are repaired as browsers do for the common cases.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwatch.session import ship_package

# A comment, a declaration, or a tag with its name and attributes.
MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their content is no markup; it ends at the end tag only.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr q ruby rb rp rt s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag ends an open element of the first set, unless one of the second set lies between them.
ENDS_BEFORE = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, {"html"}),
}
# Elements that never hold text of an article.
NO_TEXT = frozenset("head script style textarea title xmp iframe noembed noframes noscript template svg math object canvas audio video "
                    "select button dialog".split())
# Words of names that tell elements beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager "
    "toolbar header masthead footer contentinfo complementary sidebar aside widget widgets related recommended share sharing social comment "
    "comments commentlist disqus reply replies respond form search".split())
# Readers' comments are often articles of their own.
COMMENT_WORDS = frozenset("comment comments commentlist disqus reply replies respond".split())


class Page:
    """The elements of a page in document order, and its runs of text with the number of their block."""

    def __init__(self, source: str):
        self.tags, self.parents, self.attributes = ["#page"], [0], [""]
        self.texts: list[tuple[int, int, str]] = []
        self._open, self._block = [0], 0
        at, end = 0, source.rfind(">") + 1
        while found := MARKUP.search(source, at, end):
            self._text(source[at:found.start()])
            at = found.end()
            if found[2] is None:
                continue
            tag = found[2].lower()
            if found[1]:
                self._end(tag)
                continue
            self._start(tag, found[3])
            if tag in RAW:
                closing = _end_tag(tag).search(source, at)
                at = closing.end() if closing else len(source)
                self._end(tag)
            elif tag == "plaintext":
                break
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.texts.append((self._open[-1], self._block, html.unescape(text) if "&" in text else text))

    def _close(self, names: set[str], barriers: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in names:
                del self._open[depth:]
                return
            if tag in barriers:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text(" ")
            return
        if tag not in INLINE:
            self._block += 1
            self._close({"p"}, {"button", "table", "td", "th", "object", "body", "div", "article", "section", "li"})
        if tag in ENDS_BEFORE:
            self._close(*ENDS_BEFORE[tag])
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.attributes.append(attributes)
        if tag not in VOID:
            self._open.append(len(self.tags) - 1)

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._block += 1
        # An inline end tag leaves the blocks around it open.
        self._close({tag}, {"td", "th", "table", "article", "body"} - {tag} if tag in INLINE or tag == "p" else set())


@lru_cache(maxsize=None)
def _end_tag(tag: str) -> re.Pattern[str]:
    return re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I)


def _name_words(attributes: str) -> set[str]:
    names = " ".join(filter(None, (part for found in NAMES.findall(attributes) for part in found)))
    return {word.lower() for word in NAME_WORDS.findall(names)}


def article_elements(page: Page) -> list[bool]:
    """For every element whether it may hold text of an article."""
    tags, parents = page.tags, page.parents
    words = [_name_words(attributes) if attributes else set() for attributes in page.attributes]
    named = [not ASIDE_WORDS.isdisjoint(w) for w in words]
    # Elements that hold the article or its heading, and any heading.
    holds, heads, inside = [False] * len(tags), [False] * len(tags), [False] * len(tags)
    for node in range(len(tags) - 1, 0, -1):
        tag, parent = tags[node], parents[node]
        holds[node] &= COMMENT_WORDS.isdisjoint(words[node])
        holds[parent] |= holds[node] or (tag in ("h1", "main", "article") and not named[node])
        heads[parent] |= heads[node] or tag in HEADINGS
    kept = [True] * len(tags)
    for node in range(1, len(tags)):
        tag, parent = tags[node], parents[node]
        inside[node] = inside[parent] or tag in ("article", "main")
        if tag in NO_TEXT or (page.attributes[node] and HIDDEN.search(page.attributes[node])):
            kept[node] = False
        elif tag == "header":
            kept[node] = inside[parent] and heads[node]
        elif tag in ("nav", "aside", "footer", "menu"):
            kept[node] = False
        elif tag == "form" or named[node]:
            kept[node] = holds[node] or tag in ("html", "body", "main", "h1")
        kept[node] &= kept[parent]
    return kept


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_share: float) -> float:
    """Characters per tag, raised where few of them are links; ``page_share`` is the share of links in the page's text."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    few_links = math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1))
    return chars / tags * few_links / math.log(chars * link_chars / max(chars - link_chars, 1) + page_share * chars + math.e)


def _link_lists(page: Page, chars: list[int], link_chars: list[int], link_tags: list[int]) -> list[bool]:
    """Lists of nothing but links: menus without a name."""
    return [tag in ("ul", "ol") and link_tags[node] > 2 and link_chars[node] == chars[node] for node, tag in enumerate(page.tags)]


def main_text(source: str | None) -> str:
    """The text of a page's article: one line for each block, with single spaces."""
    if not source:
        return ""
    page = Page(source)
    tags, parents = page.tags, page.parents
    kept, size = article_elements(page), len(tags)
    linked = [False] * size
    for node in range(1, size):
        linked[node] = linked[parents[node]] or tags[node] == "a"
    own, chars, link_chars, below, link_tags = ([0] * size for _ in range(5))
    for node, _, text in page.texts:
        if kept[node]:
            own[node] += len(text.strip())
    for node in range(size - 1, -1, -1):
        chars[node] += own[node]
        link_chars[node] += own[node] if linked[node] else 0
        if node and kept[node]:
            parent = parents[node]
            chars[parent] += chars[node]
            link_chars[parent] += link_chars[node]
            below[parent] += below[node] + 1
            link_tags[parent] += link_tags[node] + (tags[node] == "a")
    if not chars[0]:
        return ""
    share = link_chars[0] / chars[0]
    menus = _link_lists(page, chars, link_chars, link_tags)
    density = [_density(*counts, share) for counts in zip(chars, below, link_chars, link_tags, strict=True)]
    # Text that lies directly in an element counts as one more child.
    sums = [_density(own[node], 1, own[node] if linked[node] else 0, 0, share) for node in range(size)]
    for node in range(1, size):
        if kept[node]:
            sums[parents[node]] += density[node]
    densest = max(range(size), key=lambda node: (kept[node] and sums[node], -node))

    path = [densest]
    while path[-1]:
        path.append(parents[path[-1]])
    chosen = [False] * size
    article = next((node for node in path if tags[node] in ("article", "main")), None)
    if article is not None:
        chosen[article] = True
    else:
        threshold = min(density[node] for node in path)
        best = list(range(size))
        for node in range(size - 1, 0, -1):
            if kept[node] and sums[best[node]] >= sums[best[parents[node]]]:
                best[parents[node]] = best[node]
        for node in range(size):
            if kept[node] and density[node] >= threshold:
                chosen[best[node]] = True
    for node in range(1, size):
        chosen[node] = (chosen[node] or chosen[parents[node]]) and kept[node]
        kept[node] &= not menus[node] and kept[parents[node]]

    blocks: dict[int, list[str]] = {}
    for node, block, text in page.texts:
        if chosen[node] and kept[node]:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Replace the column ``source`` by ``text``, the main text of each page; other columns stay."""
    ship_package(pages.sparkSession)
    kept = [f for f in pages.schema.fields if f.name not in (source, text)]
    keep = [f.name for f in kept]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(source)], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keep), texts], [*keep, text])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return pages.select(*keep, source).mapInArrow(extracted, f"{schema}`{text}` string")
