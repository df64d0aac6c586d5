"""Main text of web pages by wrapper induction.

Pages of one host come from one template, or from one for each type of page. The
DOM trees of a few different pages of each host and type are aligned by simple
tree matching, which shows the element that holds the varying text. Blocks
outside it that stay the same over all pages are template. A page's text is then its blocks
outside the template and outside elements that by their kind hold no article
text (menus, headers, footers, sidebars, adverts, forms, comments, ...).
"""

from __future__ import annotations

import bisect
import re
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.shared import written

PAGES_ALIGNED = 8  # to find the article's element in a type of page
LEAST_PAGES = 3    # different ones that a template block stands on
CONSTANT = 0.9     # share of the pages with text in a place that have the same text there
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without article text.
APART = frozenset("head nav footer aside form script style noscript template button select textarea iframe "
                  "object svg dialog menu".split())
APART_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
APART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscribe|sidebar|menu|"
    r"nav|navbar|navigation|breadcrumbs?|footer|comments?|disqus|share|social|popup|modal|widget)(?:$|[\s_-])|"
    r"(?:^|[\s_-])related(?:[\s_-]*(?:articles?|content|items|links|news|pages|posts?|stories)\b|$)", re.I)
# A header is the page's, and apart, unless it stands in an article: then it holds the headline.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
FRAME = frozenset(("html", "body", "main", "article"))  # too large to leave out for a name
# An element that opens closes these if still open, up to the nearest element that can hold both.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
HOLDS = frozenset("ul ol dl table article section div body".split())
ROOT = -2**63


def signature(text: str, place: int = ROOT) -> int:
    """Hash of a text in a place; a place is the hash of a label in the place above."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), place + 2**63) - 2**63


class PageBlocks(HTMLParser):
    """Text blocks of a page as (place, text), and the tree of places.

    Siblings with the same tag and names are one place. Time and memory follow
    the page's length, however deep it is nested and whatever stays open.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, place, apart
        self.last: dict[str, list[int]] = {}         # positions in ``open`` of each tag
        self.above: dict[int, tuple[int, str]] = {}  # place: the one above, and its own label
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self.text:
            text = " ".join("".join(self.text).split())
            self.text = []
            if text:
                self.blocks.append((self.open[-1][1] if self.open else ROOT, text))

    def nearest(self, tags) -> int:
        return max((self.last[t][-1] for t in tags if self.last.get(t)), default=-1)

    def close_from(self, position: int) -> None:
        while len(self.open) > position:
            self.last[self.open.pop()[0]].pop()

    def close_open(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        position = self.nearest(tags)
        if position > self.nearest(within):
            self.close_from(position)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE:
            self.end_block()
            self.close_open(("p",), HOLDS)  # a block ends an open paragraph
            if tag in CLOSES:
                self.close_open(CLOSES[tag], HOLDS - {tag})
        if tag in VOID:
            return
        named = dict(attrs)
        names = " ".join(filter(None, (named.get("class"), named.get("id"))))
        _, place, apart = self.open[-1] if self.open else ("", ROOT, False)
        apart = apart or tag in APART or "hidden" in named or named.get("role") in APART_ROLES
        if not apart and tag not in FRAME:
            header = tag == "header" or HEADER_NAMES.search(names)
            apart = bool(APART_NAMES.search(names) or header and not self.last.get("article"))
        if tag not in INLINE:
            label = f"{tag}.{names}" if names else tag
            above, place = place, signature(label, place)
            self.above.setdefault(place, (above, label))
        self.last.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, place, apart))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if self.last.get(tag):
            self.close_from(self.last[tag][-1])

    def handle_data(self, data):
        if not (self.open and self.open[-1][2]):
            self.text.append(data)


class Tree:
    """Places with text, and those above them, of one page or of several aligned ones."""

    def __init__(self, page: PageBlocks):
        self.pages: dict[int, int] = {ROOT: 1}              # pages that have a place; those above come first
        self.texts: dict[int, dict[str, int]] = {ROOT: {}}  # pages that have a text in a place
        self.kids: dict[int, list[int]] = {ROOT: []}        # places below, in order
        for place, text in page.blocks:
            new = []
            while place not in self.pages:
                new.append(place)
                place = page.above[place][0]
            for below in reversed(new):
                self.add(place, below, {})
                place = below
            self.texts[place][text] = 1

    def add(self, above: int, place: int, texts: dict[str, int]) -> None:
        self.pages[place], self.texts[place], self.kids[place] = 1, texts, []
        self.kids[above].append(place)

    def align(self, other: Tree) -> None:
        """Add a page's tree along the largest match that keeps the order of siblings (simple tree matching)."""
        size, matched = {}, {}
        for place in reversed(other.pages):  # those below come first
            if place in self.pages:
                at = {kid: k for k, kid in enumerate(self.kids[place])}
                both = [(at[kid], size[kid], kid) for kid in other.kids[place] if kid in at]
                size[place], matched[place] = heaviest_in_order(both)
                size[place] += 1
        todo = [ROOT]
        while todo:
            place = todo.pop()
            self.pages[place] += 1
            for text in other.texts[place]:
                self.texts[place][text] = self.texts[place].get(text, 0) + 1
            todo += matched[place]
            new = [(place, kid) for kid in other.kids[place] if kid not in self.pages]
            while new:
                above, kid = new.pop()
                self.add(above, kid, dict(other.texts[kid]))
                new += [(kid, below) for below in other.kids[kid]]


def heaviest_in_order(items: list[tuple[int, int, int]]) -> tuple[int, list[int]]:
    """(weight, keys) of the heaviest part of ``items`` (position, weight, key) whose positions increase."""
    ends, chains = [-1], [(0, None, None)]  # by position and weight: (weight, key, chain before)
    for position, weight, key in items:
        k = bisect.bisect_left(ends, position)
        chain = (chains[k - 1][0] + weight, key, chains[k - 1])
        after = k
        while after < len(ends) and chains[after][0] <= chain[0]:
            after += 1
        if k == len(ends) or ends[k] != position or after > k:
            ends[k:after], chains[k:after] = [position], [chain]
    total, keys, chain = chains[-1][0], [], chains[-1]
    while chain[1] is not None:
        keys.append(chain[1])
        chain = chain[2]
    return total, keys


def sketch(html: str) -> tuple[int, int, list[int], list[int]]:
    """(type, content, places, blocks) of a page, as hashes.

    Pages of one type have the same named containers, numbers in names aside.
    Each place with text is listed once with itself and once with each block.
    """
    page = PageBlocks(html)
    blocks = list(dict.fromkeys(page.blocks))
    names, seen = set(), set()
    for place, _ in blocks:
        place = page.above[place][0] if place != ROOT else ROOT
        while place != ROOT and place not in seen:
            seen.add(place)
            place, label = page.above[place]
            if "." in label or label in FRAME:
                names.add(re.sub(r"\d+", "#", label))
    places = list(dict.fromkeys(place for place, _ in blocks))
    return (signature("\x00".join(sorted(names))), signature("\x00".join(text for _, text in blocks)),
            [*places, *(place for place, _ in blocks)], [*places, *(signature(text, place) for place, text in blocks)])


def outer_places(pages: list[str]) -> list[int]:
    """Places outside the element that holds the varying text of these pages.

    Constant text inside it stays: a paragraph that many articles share is still
    article text. Under three different pages, or if nothing varies, there is no
    telling: no places.
    """
    trees = [Tree(PageBlocks(html)) for html in dict.fromkeys(pages)]
    if len(trees) < LEAST_PAGES:
        return []
    root = trees[0]
    for other in trees[1:]:
        root.align(other)
    varying = {}
    for place in reversed(root.pages):
        varying[place] = (sum(len(t) for t, n in root.texts[place].items() if n < root.pages[place])
                          + sum(varying[kid] for kid in root.kids[place]))
    found, todo, half = [], [ROOT], varying[ROOT] / 2
    if not half:
        return []
    while todo:
        place = todo.pop()
        # The smallest element with most of the varying text is the article's.
        if varying[place] > half and all(varying[kid] <= half for kid in root.kids[place]):
            continue
        if root.texts[place]:
            found.append(place)
        todo += root.kids[place]
    return sorted(found)


def main_text(html: str | None, template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page that are not template, in page order, one a line."""
    blocks = PageBlocks(html).blocks if html else []
    return "\n".join(text for place, text in blocks if not template or signature(text, place) not in template)


def host_templates(rows: DataFrame) -> DataFrame:
    """(host, template): hashes of the template blocks of each host that has some.

    ``rows`` has (id, html, host). Copies of a page count once. Blocks are
    counted over all pages of a host, and over those of each type, so that the
    template of a rare type is found too.
    """
    @F.pandas_udf("type long, content long, paths array<long>, blocks array<long>")
    def sketches(html: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sketch(h) for h in html], columns=["type", "content", "paths", "blocks"])

    rows = rows.where("host <> '' and html <> ''")
    pages = written(rows.select("host", "id", sketches("html").alias("page")).select("host", "id", "page.*")
                    .dropDuplicates(["host", "type", "content"]), "page-blocks")
    pages = pages.withColumn("type", F.explode(F.array(F.lit(0).cast("long"), "type")))  # 0: all of the host
    order = Window.partitionBy("host", "type").orderBy(F.xxhash64("content"), "content", "id")
    # Written, so that Spark knows their size: pages are not shuffled to meet a small table.
    chosen = written(pages.select("host", "type", "content", "id").withColumn("k", F.row_number().over(order))
                     .where(F.col("k") <= PAGES_ALIGNED).select("host", "type", "id"), "aligned-pages")

    def learn(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"path": outer_places(list(frame["html"]))}).assign(host=key[0], type=key[1])

    outer = (rows.select("host", "id", "html").join(chosen, ["host", "id"]).select("host", "type", "html")
             .groupBy("host", "type").applyInPandas(learn, "path long, host string, type long"))
    counts = (pages.select("host", "type", F.explode(F.arrays_zip("paths", "blocks")).alias("at"))
              .groupBy("host", "type", F.col("at.paths").alias("path"), F.col("at.blocks").alias("block"))
              .agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES))
    places = counts.where("path = block").select("host", "type", "path", F.col("n").alias("all"))
    constant = (counts.where("path <> block").join(places, ["host", "type", "path"])
                .where(F.col("n") >= CONSTANT * F.col("all")))
    return (constant.join(outer, ["host", "type", "path"]).groupBy("host")
            .agg(F.array_sort(F.collect_set("block")).alias("template")))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id_col, url, text, n_chars) for every row; null or empty pages have an empty text.

    Pages without a host (null or malformed URL) have no template.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), "://([^/?#]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        F.coalesce(host, F.lit("")).alias("host"))
    templates = written(host_templates(rows.select("id", "html", "host")), "templates")

    @F.pandas_udf("string")
    def text_of(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(t) if t is not None else frozenset()) for h, t in zip(html, template)],
                         dtype=object)

    return (rows.join(templates, "host", "left").withColumn("text", text_of("html", "template"))
            .select(F.col("id").alias(id_col), "url", "text", F.length("text").cast("long").alias("n_chars")))
