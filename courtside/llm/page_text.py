"""The main text of web pages, by the ratio of text to tags.

The standard library's parser streams over a page once and cuts it into lines at
block elements.  Article text has long lines with few tags, menus and lists of
links have the reverse.  The ratios are smoothed along the page with a Gaussian
and split into two clusters; the elements that hold lines of the upper cluster
are the content regions.  They are widened to the article around them, and all
lines there are kept, headlines and short closing sections included.
Elements that never hold article text, by tag, role or class, are left out.  A
form, a role or a class says so only as long as the article lies elsewhere.

A null or empty page, and one without such text, has an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small"
             " span strike strong sub sup time tt u var wbr br img".split())
REGIONS = set("html body main article section div td blockquote".split())
WHOLE = ("html", "body", "article", "main")
# Elements, roles and class words of what surrounds an article.
ASIDE_TAGS = set("head script style noscript template nav footer aside button select textarea iframe object svg"
                 " menu dialog".split())
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr"
                  " notice notices popup modal newsletter subscribe signup login sidebar menu nav navbar navigation"
                  " breadcrumb breadcrumbs footer comment comments disqus related share sharing social widget toolbar".split())
# Words that may stand beside these in one name: a site-footer is a footer, but a share-price is no share button.
PLACE_NAMES = set("site page main global top bottom left right bar box list links link buttons button icons section area container"
                  " wrapper wrap block slot inner outer primary secondary item items content form panel posts stories articles thread"
                  " unit zone row col group header message overlay".split())
# These surround the page, but within an article they hold its headline.
HEADERS = {"header", "masthead", "banner"}

# An element without end tag ends where one of the given tags starts; first the tags that shut the search for it in.
BLOCKS = ("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre"
          " section table ul")
ENDS = [(tags.split(), ends.split(), set(within.split())) for tags, ends, within in (
    (BLOCKS, "p", "table td th button"), ("li", "li", "ul ol menu"), ("td th", "td th", "tr table"), ("tr", "tr", "table"),
    ("thead tbody tfoot", "thead tbody tfoot tr", "table"), ("dt dd", "dt dd", "dl"), ("option optgroup", "option", "select"))]
ENDED_BY = {tag: [(set(ends), within) for tags, ends, within in ENDS if tag in tags] for tags, _, _ in ENDS for tag in tags}

# Without an article element, so much text in lines of a passage's length is taken for the article.
PASSAGE, ENOUGH = 80, 500

SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)


@dataclass
class Element:
    tag: str
    aside: bool
    region: int    # the innermost region around it; 0 for none
    article: int   # the outermost article around it, or else main element; 0 for none
    doubtful: int  # the innermost element around it that surrounds an article by its class, role or form; 0 for none


@dataclass
class Line:
    text: str
    tags: int
    region: int
    article: int
    doubtful: int


def surrounds(values: dict[str, str | None], in_article: bool) -> bool:
    """Whether role, class or id name something that surrounds an article."""
    if (values.get("role") or "").lower() in ASIDE_ROLES:
        return True
    for name in f"{values.get('class') or ''} {values.get('id') or ''}".lower().split():
        words = set(re.findall(r"[a-z]+", name))
        telling = ASIDE_NAMES if in_article else ASIDE_NAMES | HEADERS
        if words & telling and words <= telling | PLACE_NAMES:
            return True
    return False


class PageLines(HTMLParser):
    """Collects the lines outside elements that surround an article by their tag."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, 0, 0)]
        self.open_tags = Counter()
        self.lines: list[Line] = []
        self.tag_of: dict[int, str] = {}  # the tag of each region
        self.above: dict[int, int] = {0: 0}  # the next region, or doubtful element, around each one
        self.around: dict[int, int] = {}  # the doubtful element around each article
        self.parts: list[str] = []
        self.tags = 0
        self.seen = 0

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            top = self.open[-1]
            self.lines.append(Line(text, self.tags, top.region, top.article, top.doubtful))
            self.tags = 0
        self.parts = []

    def close_from(self, at: int) -> None:
        """Close the open element at this place and all within it."""
        if self.open[-1].doubtful != self.open[at - 1].doubtful:
            self.end_line()
        self.open_tags.subtract(element.tag for element in self.open[at:])
        del self.open[at:]

    def end_implied(self, tag: str) -> None:
        for ends, within in ENDED_BY.get(tag, ()):
            if any(self.open_tags[end] for end in ends):
                for k in range(len(self.open) - 1, 0, -1):
                    if self.open[k].tag in ends:
                        self.end_line()
                        self.close_from(k)
                        break
                    if self.open[k].tag in within:
                        break

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        self.end_implied(tag)
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_line()
        top = self.open[-1]
        region, article, doubtful = top.region, top.article, top.doubtful
        self.seen += 1
        if tag in REGIONS:
            self.above[self.seen] = region
            region = self.seen
            self.tag_of[region] = tag
        if tag in ("article", "main") and not article or tag == "article" and self.tag_of[article] == "main":
            article = self.seen
            self.around[article] = doubtful
        values = dict(attrs)
        aside = top.aside or tag in ASIDE_TAGS or tag == "header" and not article or "hidden" in values and tag not in WHOLE
        if not aside and tag not in WHOLE and (tag == "form" or surrounds(values, article > 0)):
            if tag in INLINE:
                aside = True
            else:
                self.seen += 1
                self.above[self.seen] = doubtful
                doubtful = self.seen
        self.open.append(Element(tag, aside, region, article, doubtful))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if self.open_tags[tag]:
            self.close_from(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def handle_data(self, data):
        if not self.open[-1].aside:
            self.parts.append(data)


def upper_cluster(values: np.ndarray) -> np.ndarray:
    """Split values into two clusters around their means; True for the upper one (all, if there is just one)."""
    cut = (values.min() + values.max()) / 2
    while True:
        upper = values >= cut
        if upper.all():
            return upper
        after = (values[upper].mean() + values[~upper].mean()) / 2
        if abs(after - cut) < 1e-9:
            return upper
        cut = after


def holders(above: dict[int, int], at: int) -> set[int]:
    """The element and all that hold it, and 0."""
    found = {0}
    while at:
        found.add(at)
        at = above[at]
    return found


def held_by(above: dict[int, int], kept: set[int]) -> set[int]:
    """The elements given and all within them."""
    found = set(kept)
    for at in sorted(above):  # an element comes after those that hold it
        if above[at] in found:
            found.add(at)
    return found


def article_lines(parser: PageLines) -> list[Line]:
    """The lines outside doubtful elements, except those that hold the page's article."""
    outside = [line for line in parser.lines if not line.doubtful]
    cleared = 0
    if len(outside) < len(parser.lines) and not any(
            line.article and (parser.tag_of[line.article] == "article" or len(line.text) >= PASSAGE) for line in outside):
        articles, passages = Counter(), Counter()
        for line in parser.lines:
            if line.article and line.doubtful == parser.around[line.article]:
                articles[line.doubtful] += len(line.text)
            if len(line.text) >= PASSAGE:
                passages[line.doubtful] += len(line.text)
        best, size = articles.most_common(1)[0] if articles else (0, 0)
        if size > max((other for place, other in passages.items() if place != best), default=0):
            cleared = best
        elif passages and not passages[0]:
            best, size = passages.most_common(1)[0]
            cleared = best if size >= ENOUGH else 0
    kept, tags, clear = [], 0, holders(parser.above, cleared)
    for line in parser.lines:
        tags += line.tags
        if line.doubtful in clear:
            kept.append(replace(line, tags=tags))
            tags = 0
    return kept


def widened(content: list[Line], lines: list[Line], tag_of: dict[int, str], above: dict[int, int]) -> set[int]:
    """The regions to keep, given the lines of the upper cluster.

    These are the articles around them, or else the main element.  Without either it is
    the smallest region that holds them all, if they are at least half of its lines.
    """
    found = {line.article for line in content if line.article}
    articles = {region for region in found if tag_of[region] == "article"} or found
    inner = {line.region for line in content if line.article not in articles and line.region}
    shared = content[0].region
    for region in inner | {line.region for line in content}:
        while region != shared:  # the later of two elements can't hold the other
            region, shared = min(region, shared), above[max(region, shared)]
    if not articles and shared:
        within = held_by(above, {shared})
        if tag_of[shared] not in ("html", "body") and 2 * len(content) >= sum(line.region in within for line in lines):
            return {shared}
    return articles | inner


def main_text(html: str | None) -> str:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = article_lines(parser)
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    weight = np.convolve(np.ones(len(ratios) + 4), SMOOTHING, "valid")
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, "valid") / weight
    kept = widened([line for line, upper in zip(lines, upper_cluster(smooth)) if upper], lines, parser.tag_of, parser.above)
    kept = held_by(parser.above, kept - {0})
    return "\n".join(line.text for line in lines if not line.region or line.region in kept)


def page_text(html: Column) -> Column:
    """The main text of each page: one line per block, in page order."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return texts(html)
