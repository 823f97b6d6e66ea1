"""The main text of web pages, found by composite text density.

Articles hold many characters per tag and few of them in links; menus, adverts and footers are the
reverse. Every block of a page gets a density: its characters per tag, scaled down by the share of
links. The block whose children's densities sum highest is the heart of the article. The lowest
density on the way from there to the page's body is the threshold at which text elsewhere on the
page belongs to the article too. Parts that say by their tag, role or class what they are (menus,
headers, footers, sidebars, notices, adverts, forms, reader comments) never belong to it.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinrate.sources.tables import read_table

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp
    rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold article text.
NO_TEXT = frozenset("""applet aside audio button canvas datalist dialog fieldset footer form head iframe input map math
    menu nav noscript object option script select style svg template textarea title video""".split())
# Roles, and words of class names and ids, by which pages mark what is not the article.
OTHER_PARTS = frozenset("""ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer form
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice notification paywall popup promo
    promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar trending widget""".split())
# First words of class names that tell of a layout or a state, not of what the element is.
LAYOUT = frozenset("has hide is no show with without".split())
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that a start tag closes when they are still open, and where the search for them ends.
_PARTS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
          "tr": ("tr",), "option": ("option",), "tbody": ("thead", "tbody"), "tfoot": ("thead", "tbody")}
_WHOLES = frozenset("article body button dl main ol section select table template ul".split())

LINK_SHARE = 0.05  # the least share of link text assumed for a page; keeps the scale finite without links
NEARBY = 0.5  # text outside the heart of the article needs this share of the threshold


def _is_other_part(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element says that it is no part of the article."""
    if tag in NO_TEXT or (tag == "header" and not in_article):
        return True
    values = {k: v or "" for k, v in attrs}
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", "").lower():
        return True
    if tag in ("article", "main"):
        return False
    if values.get("role", "").lower() in OTHER_PARTS:
        return True
    for name in (values.get("class", "") + " " + values.get("id", "")).split():
        words = [w.lower() for w in WORDS.findall(name)]
        if words and words[0] not in LAYOUT and (words[0] in OTHER_PARTS or words[-1] in OTHER_PARTS):
            if not (in_article and words[-1] == "header"):  # the heading of the article itself
                return True
    return False


class Page(HTMLParser):
    """The blocks of one page in page order; each knows its parent, its texts and its links.

    Inline elements belong to the block around them, so emphasis doesn't thin out a paragraph.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.other = [0], [False]
        self.tags, self.links, self.chars, self.link_chars = [1], [0], [0], [0]
        self.texts: list[tuple[int, str]] = []  # (block, text), in page order
        self.open: list[tuple[str, int]] = [("body", 0)]  # open elements and the block each belongs to
        self.count: dict[str, int] = {}
        self.feed(html)
        self.close()

    def _pop(self) -> None:
        self.count[self.open.pop()[0]] -= 1

    def _close(self, tags: tuple[str, ...], until: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these tags and all that lies in it."""
        if any(self.count.get(t) for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in tags:
                    while len(self.open) > i:
                        self._pop()
                    return
                if self.open[i][0] in until:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag == "br":
            self.texts.append((self.open[-1][1], " "))
            return
        if tag not in INLINE:
            self._close(("p",), _WHOLES)
        if tag in _PARTS:
            self._close(_PARTS[tag], _WHOLES)
        block = self.open[-1][1]
        in_article = bool(self.count.get("article") or self.count.get("main"))
        other = self.other[block] or _is_other_part(tag, attrs, in_article)
        if tag not in INLINE or other != self.other[block]:
            self.parent.append(block)
            self.other.append(other)
            for numbers, first in ((self.tags, 1), (self.links, 0), (self.chars, 0), (self.link_chars, 0)):
                numbers.append(first)
            block = len(self.parent) - 1
            self.texts.append((block, "" if tag in INLINE else " "))
        if tag == "a":
            self.links[block] += 1
        if tag not in VOID:
            self.open.append((tag, block))
            self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if self.count.get(tag):
            self._close((tag,))
        if tag not in INLINE:
            self.texts.append((self.open[-1][1], " "))

    def handle_data(self, data: str) -> None:
        block, n = self.open[-1][1], len("".join(data.split()))
        self.chars[block] += n
        if self.count.get("a"):
            self.link_chars[block] += n
        self.texts.append((block, data))


def density(chars: int, tags: int, link_chars: int, links: int, link_share: float) -> float:
    """Characters per tag, scaled by how little of the text and of the tags are links.

    ``link_share`` is the share of link text in the whole page.
    """
    if not chars:
        return 0.0
    scale = log(log(chars / max(chars - link_chars, 1) * link_chars + link_share * chars + e))
    return chars / tags * log(max(chars * tags / (max(link_chars, 1) * max(links, 1)), 1)) / scale


def main_text(html: str | None) -> str:
    """The article of one page, white space turned into single spaces; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    n = len(page.parent)
    own = [(page.chars[i], page.link_chars[i], page.links[i]) for i in range(n)]
    for i in range(n - 1, 0, -1):  # children stand behind their parents
        for numbers in (page.tags, page.links, page.chars, page.link_chars):
            numbers[page.parent[i]] += numbers[i]
    share = max(page.link_chars[0] / max(page.chars[0], 1), LINK_SHARE)
    dense = [density(page.chars[i], page.tags[i], page.link_chars[i], page.links[i], share) for i in range(n)]
    sums = [density(chars, 1, link_chars, links, share) for chars, link_chars, links in own]
    for i in range(1, n):
        if not page.other[i]:
            sums[page.parent[i]] += dense[i]

    best = list(range(n))  # the block with the highest sum in each subtree
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        if not page.other[i] and sums[best[i]] > sums[best[up]]:
            best[up] = best[i]
    heart = at = best[0]
    threshold = dense[heart]
    while at:
        at = page.parent[at]
        threshold = min(threshold, dense[at])

    chosen = {heart}
    inside = [False] * n
    for i in range(n):
        if page.other[i]:
            continue
        if i and dense[i] >= NEARBY * threshold:
            chosen.add(best[i])
        menu = page.links[i] > 2 and 2 * page.link_chars[i] > page.chars[i]
        inside[i] = not menu and (i in chosen or (i > 0 and inside[page.parent[i]]))
    return " ".join("".join(text if inside[block] else " " if text == " " else ""
                            for block, text in page.texts).split())


@F.pandas_udf(T.StringType())
def _main_text(html: pd.Series) -> pd.Series:
    return html.map(main_text, na_action=None)


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the column ``into``: the article text of each page.

    Each page is read whole and alone, whatever its length, so nothing is shuffled. Null and empty
    pages, and pages without an article, give the empty text. Repeated rows each keep theirs. A
    column already named ``into`` is replaced.
    """
    return pages.withColumn(into, _main_text(F.col(f"`{html_col}`").cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
