"""Find the main text of web pages by how much text their lines hold for each tag.

The standard library's parser turns a page into events. They give lines (the
text between two block tags), each with its tags, and the tree of elements that
hold them. Prose has many characters for each tag, menus and lists of links
have few. That ratio is smoothed along the page, and neighbouring lines above
one standard deviation form clusters. The element around the largest cluster is
the main region; all its lines are returned, short ones included.

Elements that never hold main text (menus, sidebars, forms, adverts, comments
and the like) are recognised by tag, role or class name and give no lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Tags that end the line before them. Those in REGIONS can hold a main text.
REGIONS = frozenset("article body center div main section table td".split())
BLOCKS = REGIONS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hr html legend li menu nav ol option p pre search summary tbody tfoot th thead title tr ul".split()
)
#: Tags without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of these ends where the next one like it begins.
REPEATED = frozenset("dd dt li option td th tr".split())
#: Tags whose content is no main text.
UNWANTED = frozenset(
    "aside button datalist dialog footer form head iframe menu nav noscript object script search select style svg template"
    " textarea".split()
)
#: Roles and parts of class names or ids that mark such content as well.
UNWANTED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
UNWANTED_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related"
    " share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Class names that start so describe the layout around, as in ``has-sidebar``.
DESCRIBING = frozenset("has no with without".split())
#: Unwanted parts that may hold whole articles of others, such as replies.
FOREIGN = frozenset("aside comment comments disqus related sidebar".split())

#: Lines on each side that the smoothing weighs, one standard deviation being one line.
KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)
KERNEL /= KERNEL.sum()
#: Share of a cluster's text that its element must hold.
HELD = 0.9


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """What marks an element as unwanted; empty for others."""
    found = {tag} & UNWANTED
    for name, value in attrs:
        value = (value or "").lower()
        if name == "role":
            found |= {value} & UNWANTED_ROLES
        elif name == "hidden" or name == "style" and "display:none" in value.replace(" ", ""):
            found.add("hidden")
        elif name in ("class", "id") and tag not in ("html", "body"):
            for own in value.split():
                parts = re.split(r"[-_]+", own)
                if parts[0] not in DESCRIBING:
                    found |= UNWANTED_NAMES.intersection(parts)
    return found


class PageLines(HTMLParser):
    """Lines of a page: their texts, characters outside links, tags and regions."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.plain: list[int] = []
        self.tags: list[int] = []
        self.region: list[int] = []
        self.parents, self.names = [0], ["html"]
        self._open: list[tuple[str, set[str], int]] = []
        self._places: dict[str, list[int]] = defaultdict(list)
        self._regions: list[int] = []
        self._unwanted = 0
        self._parts: list[str] = []
        self._plain = self._seen = 0
        self._in_link = False

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.texts.append(text)
            self.plain.append(self._plain)
            self.tags.append(max(1, self._seen))
            self.region.append(self._open[self._regions[-1]][2] if self._regions else 0)
            self._seen = 0
        self._parts, self._plain = [], 0

    def _close_from(self, place: int) -> None:
        """End the element at ``place`` and all that is open inside it."""
        while len(self._open) > place:
            tag, marks, _ = self._open.pop()
            self._places[tag].pop()
            self._unwanted -= bool(marks)
            if self._regions and self._regions[-1] == len(self._open):
                self._regions.pop()

    def _within_region(self, tag: str) -> int | None:
        """Place of the innermost open ``tag`` that no region inside it parts from here."""
        places, inner = self._places[tag], self._regions[-1] if self._regions else -1
        return places[-1] if places and places[-1] >= inner else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._seen += 1
        if tag in BLOCKS:
            self._end_line()
            self._in_link = False
            for ended in ("p", tag) if tag in REPEATED else ("p",):
                if (place := self._within_region(ended)) is not None:
                    self._close_from(place)
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID:
            return
        self._in_link |= tag == "a"
        marks = _marks(tag, attrs)
        if tag in ("article", "main") and not marks:
            self._unwrap()
        if tag == "header" and not any(self._places[t] for t in ("article", "main")):
            marks.add(tag)
        if tag in REGIONS:
            self._regions.append(len(self._open))
            self.parents.append(self._open[self._regions[-2]][2] if len(self._regions) > 1 else 0)
            self.names.append(tag)
        self._places[tag].append(len(self._open))
        self._open.append((tag, marks, len(self.parents) - 1))
        self._unwanted += bool(marks)

    def _unwrap(self) -> None:
        """An article shows that a form or menu around it is the page's frame, or was never ended."""
        if self._unwanted and not any(marks & FOREIGN for _, marks, _ in self._open):
            self._open = [(tag, set(), region) for tag, _, region in self._open]
            self._unwanted = 0

    def handle_endtag(self, tag: str) -> None:
        self._seen += 1
        if tag in BLOCKS:
            self._end_line()
        if tag == "a":
            self._in_link = False
        if tag in BLOCKS and self._places[tag]:
            self._close_from(self._places[tag][-1])
        elif (place := self._within_region(tag)) is not None:
            self._close_from(place)

    def handle_data(self, data: str) -> None:
        if not self._unwanted:
            self._parts.append(data)
            if not self._in_link:
                self._plain += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _main_region(lines: PageLines) -> int:
    """The region around the largest cluster of lines with much text for their tags."""
    plain = np.array(lines.plain, float)
    ratio = np.convolve(plain / np.array(lines.tags), KERNEL)[len(KERNEL) // 2 :][: len(plain)]
    dense = ratio >= ratio.std()
    cluster = np.cumsum(np.diff(dense, prepend=False))
    sizes = np.bincount(cluster, plain * dense)
    held = np.bincount(lines.region, plain * (cluster == sizes.argmax()), len(lines.parents))
    total = held.sum()
    for region in range(len(held) - 1, 0, -1):
        if held[region] >= HELD * total:
            break
        held[lines.parents[region]] += held[region]
    else:
        region = 0
    around = region
    while around and lines.names[around] not in ("article", "main"):
        around = lines.parents[around]
    return around or region


def main_text(html: str | None) -> str:
    """The main text of one page, a line for each block; empty for null, empty or textless pages."""
    html = html or ""
    lines = PageLines()
    # A comment that never ends hides the rest of the page.
    lines.feed(html + "-->" if html.rfind("<!--") > html.rfind("-->") else html)
    lines.close()
    if not lines.texts:
        return ""
    region = _main_region(lines)
    inside = [region == 0]
    for k in range(1, len(lines.parents)):
        inside.append(k == region or inside[lines.parents[k]])
    return "\n".join(text for text, own in zip(lines.texts, lines.region) if inside[own])


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages (html, ...)`` with the main text of each page as ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends. Nothing of the main region is left
    out. Null and empty pages give an empty text, repeated rows stay, an
    existing column ``text`` is replaced, and an empty table gives an empty one.
    """
    return pages.withColumn("text", _main_texts(F.col("html").cast("string")))
