"""The main text of web pages, by a graphical model over their element tree.

Every block element is content or not.  What it looks like (tag, class, length,
share of links) speaks for one or the other, and so do the labels of its parent
and children.  Both are learned by counting in labelled pages.  For a page,
messages go up the tree and down again (sum-product), which gives each element
its exact probability of being content, seen with all others.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hydrodam.llm.labelled_pages import labelled_pages

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style template noscript svg iframe head title object canvas".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
             "sub sup time tt u var ruby rb rt rp nobr".split())
# Elements that an opening tag of the key ends, if they are open and nothing in between holds them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDS = set("ul ol dl table div section article body select".split())
IN_HEAD = SILENT | set("meta link base".split())  # anything else ends an open head
IN_PARAGRAPH = INLINE | VOID | SILENT | set("button label select option textarea".split())


class Element:
    __slots__ = ("tag", "within", "look", "parent", "main", "letters", "linked")

    def __init__(self, tag: str, within: str, look: str, parent: int, main: int | None):
        self.tag, self.within, self.look, self.parent, self.main = tag, within, look, parent, main
        self.letters = self.linked = 0


class Page(HTMLParser):
    """Block elements in page order, parents first, and texts by their element.

    Unclosed and stray tags are taken as browsers take them, near enough.  Only with
    ``labelled`` does an attribute ``data-main`` say what is main text."""

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.elements = [Element("page", "", "", -1, None)]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self.open: list[tuple[str, int]] = [("page", 0)]
        self.block = self.silent = self.links = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag not in IN_HEAD:
            self.end({"head"}, set())
        if tag in VOID:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        if tag in ("body", "html"):
            return
        if tag not in IN_PARAGRAPH:
            self.end({"p"}, HOLDS)
        if tag in ENDS:
            self.end(ENDS[tag], HOLDS - {"div"})
        at = self.open[-1][1]
        if tag in SILENT:
            self.silent += 1
        elif tag == "a":
            self.links += 1
        elif tag not in INLINE:
            given = {k: v or "" for k, v in attributes}
            look = " ".join(given.get(k, "") for k in ("class", "id", "role")).lower()
            main = given.get("data-main") if self.labelled else None
            self.elements.append(Element(tag, self.elements[at].tag, look, at, int(main) if main else self.elements[at].main))
            at = len(self.elements) - 1
            self.block += 1
        self.open.append((tag, at))

    def handle_endtag(self, tag: str) -> None:
        if any(name == tag for name, _ in self.open[1:]):
            self.end({tag}, set())

    def end(self, tags: set[str], holders: set[str]) -> None:
        """Closes the innermost of these elements and all in it, unless a holder lies between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                for tag, _ in self.open[i:]:
                    self.silent -= tag in SILENT
                    self.links -= tag == "a"
                    self.block += tag not in INLINE and tag not in SILENT
                del self.open[i:]
                return
            if self.open[i][0] in holders:
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self.end({"head"}, set())
        if not self.silent:
            at = self.open[-1][1]
            self.texts.append((at, self.block, data))
            size = len(data.strip())
            self.elements[at].letters += size
            self.elements[at].linked += size * (self.links > 0)


def signs(element: Element) -> list[str]:
    """What an element looks like."""
    size, links = element.letters, element.linked
    return ["tag " + element.tag, f"tag {element.tag} in {element.within}", "size " + str(len(str(size // 10)) if size else "none"),
            "links " + ("none" if not links else "some" if 2 * links < size else "most"),
            *("name " + w for w in set(re.findall(r"[a-z]+", element.look)))]


class Model:
    """Log potentials, counted in labelled pages with one added to each count."""

    def __init__(self, pages: list[str]):
        seen, pairs = (Counter(), Counter()), Counter()
        for page in pages:
            elements = Page(page, labelled=True).elements
            for e in elements[1:]:
                seen[e.main or 0].update(signs(e))
                pairs[elements[e.parent].main or 0, e.main or 0] += 1
        labels = [pairs[0, x] + pairs[1, x] for x in (0, 1)]
        self.sign = {s: log((seen[1][s] + 1) / (labels[1] + 2)) - log((seen[0][s] + 1) / (labels[0] + 2))
                     for s in seen[0] | seen[1]}
        self.child = [[(pairs[p, x] + 1) / (pairs[p, 0] + pairs[p, 1] + 2) for x in (0, 1)] for p in (0, 1)]

    def content(self, elements: list[Element]) -> list[float]:
        """Each element's probability of being content."""
        (a, b), (c, d) = self.child
        odds = [exp(max(-30.0, min(30.0, sum(self.sign.get(s, 0.0) for s in signs(e))))) for e in elements]
        odds[0] = 1e-9  # the page itself is not
        up = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):  # messages to parents, as odds
            up[i] = (c + d * odds[i]) / (a + b * odds[i])
            at = elements[i].parent
            odds[at] = min(1e30, max(1e-30, odds[at] * up[i]))
        for i in range(1, len(elements)):  # and to children: what a parent knows from elsewhere
            rest = odds[elements[i].parent] / up[i]
            odds[i] = min(1e30, max(1e-30, odds[i] * (b + d * rest) / (a + c * rest)))
        return [x / (1 + x) for x in odds]


@lru_cache(maxsize=1)
def model() -> Model:
    return Model(labelled_pages())


def main_text(html: str | None) -> str:
    """The main text: white space in a block as one space, blocks on lines of their
    own.  Null and empty pages, and those without content, give an empty text."""
    page = Page(html or "")
    content = model().content(page.elements)
    blocks: dict[int, list[str]] = {}
    for at, block, text in page.texts:
        if content[at] >= 0.5:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of each in column ``text``, which replaces one of that name."""
    def extract_all(column: pd.Series) -> pd.Series:
        return column.map(main_text).astype(object)

    extract = F.pandas_udf(extract_all, StringType())
    return pages.withColumn(text, extract.asNondeterministic()(F.coalesce(F.col(f"`{html}`"), F.lit(""))))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return (extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
