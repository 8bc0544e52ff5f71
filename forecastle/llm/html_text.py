"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams events; they are gathered into lines, one for each
block-level element's run of text. A line's score is its text length over the tags around it.
Scores are smoothed with a Gaussian along the page and lines above a threshold form the
content cluster. The container that holds most of the cluster's text is the content region:
all its lines are returned, short ones included, so that a brief paragraph inside an article
is not lost to its low score. Without an article element, the region grows outwards as long as
that adds a heading or further text of the article.

Text inside elements that are not content by their tag, role or class name (navigation,
adverts, forms, comments and the like) does not become a line. Such a name can also stand on a
wrapper around the whole page ('has-sidebar'). If most of a page's text is left out for one
name, the page is read again without regard to that name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecastle.llm.common import per_text, text_rows

# Elements that never hold a page's main text.
SKIPPED_TAGS = frozenset(
    "annotation annotation-xml aside audio button canvas datalist dialog footer head iframe input label menu nav noframes "
    "noscript object option script select style svg template textarea title video".split()
)
# Elements without content or end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not start a new line of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr math mfrac mi mn mo mrow mspace msqrt msub msubsup msup mtext semantics".split()
)
# Elements whose start closes an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav "
    "ol p pre section table ul".split()
)
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class and id names that mark text around the content.
NAME_WORDS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|replies|respond|share|sharing|"
    r"sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
)
SKIPPED_NAMES = re.compile(rf"(?:^|[\s_-]){NAME_WORDS}(?:$|[\s_-])", re.IGNORECASE)
# Inside an article names can speak of its subject, like share-price or related-work. There the
# other words of a name must be ones that only say what kind of box it is.
BOX_WORDS = (
    r"(?:area|articles?|bar|block|body|box|buttons?|card|container|content|entry|footer|form|group|icons?|inline|inner|"
    r"items?|links?|list|media|outer|panel|posts?|section|signup|slot|stories|story|text|thread|title|top|bottom|left|"
    r"right|unit|wrap|wrapper|[0-9]+)"
)
SKIPPED_IN_ARTICLE = re.compile(rf"(?:{BOX_WORDS}[_-]+)*{NAME_WORDS}(?:[_-]+(?:{BOX_WORDS}|{NAME_WORDS}))*", re.IGNORECASE)
# Names of readers' comments, which can be longer than the article.
COMMENT_NAMES = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.IGNORECASE)
# Names of a page's header; an article's own header holds its heading.
HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
# Elements that can be the content region. One of the first kind is taken as a whole.
ARTICLE_TAGS = frozenset(("article", "main"))
CONTAINER_TAGS = ARTICLE_TAGS | frozenset("blockquote body div dl ol pre section table tbody td ul".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
SMOOTHING = 1.5
REGION_SHARE = 0.7
# Share of a page's text from which a name is taken to stand on its content: in general, and where
# the rest of the page has a heading or an article of its own or the name is one of comments.
WRAPPER_SHARE, SURE_WRAPPER_SHARE = 0.7, 0.95


class LineReader(HTMLParser):
    """Gathers the page's lines of text, their numbers of tags, and which lines each element holds.

    ``wrappers`` are the names that do not mark text around the content on this page.
    """

    def __init__(self, wrappers: frozenset[str] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.lines: list[tuple[str, int]] = []
        self.open: list[tuple[str, int]] = []  # tag and number of each open element
        self.open_tags: Counter[str] = Counter()
        self.skipping = 0  # depth in ``open`` from which text is skipped, plus one
        self.unread = self.unread_before = 0  # open links and skipped elements, now and when skipping began
        self.parents = [0]  # number of the element around each
        self.spans = [[0, None]]  # first line of each element, and the first after it
        self.containers: dict[int, bool] = {}  # number: whether it is an article
        self.open_headings: list[str] = []
        self.headings: dict[int, str] = {}  # position of a line inside a heading: tag
        self.links: set[int] = set()  # positions of lines that consist of links
        self.only_links = True
        self.reason: str | None = None  # the name for which text is being skipped
        self.left_out: Counter[str] = Counter()  # characters skipped for each name
        self.tops: set[tuple[str | None, str]] = set()  # (name skipped for, tag) of headings and articles
        self.texts: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            if self.only_links:
                self.links.add(len(self.lines))
            if self.open_headings:
                self.headings[len(self.lines)] = self.open_headings[-1]
            self.lines.append((text, self.tags))
            self.tags = 0
        self.texts.clear()
        self.only_links = True

    def push(self, tag: str, number: int) -> None:
        self.open.append((tag, number))
        self.open_tags[tag] += 1
        self.unread += tag == "a" or tag in SKIPPED_TAGS

    def in_article(self) -> bool:
        return any(self.open_tags[t] for t in ARTICLE_TAGS)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag == "br":
                self.texts.append("\n")
            elif tag == "hr":
                self.end_line()
            return
        if tag in CLOSES_P and self.open_tags["p"]:
            self.close_element("p")
        elif tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self.open and self.open[-1][0] == tag:
            self.close_element(tag)
        if tag == "h1" or tag in ARTICLE_TAGS:
            self.tops.add((self.reason if self.skipping else None, tag))
        if self.skipping:
            self.push(tag, 0)
            return
        self.tags += 1
        if tag not in INLINE_TAGS:
            self.end_line()
        self.reason = None if tag in SKIPPED_TAGS else next(self.marks(tag, attrs), None)
        unread, number = self.unread, len(self.spans)
        self.parents.append(self.open[-1][1] if self.open else 0)
        self.spans.append([len(self.lines), None])
        self.push(tag, number)
        if tag in CONTAINER_TAGS:
            self.containers[number] = tag in ARTICLE_TAGS
        elif tag in HEADINGS:
            self.open_headings.append(tag)
        if tag in SKIPPED_TAGS or self.reason:
            self.end_line()
            self.skipping, self.unread_before = len(self.open), unread

    def marks(self, tag: str, attrs: list[tuple[str, str | None]]) -> Iterator[str]:
        """The names by which an element stands around the content, but for those of wrappers."""
        if tag in ("html", "body", "main", "article"):
            return
        in_article = self.in_article()
        found = []
        if tag == "form" or tag == "header" and not in_article:
            found.append(f"<{tag}>")
        for name, value in attrs if tag != "header" or not in_article else ():
            if name == "hidden" or name == "aria-hidden" and value == "true":
                found.append("hidden")
            elif name == "role" and (value or "").lower() in SKIPPED_ROLES:
                found.append(f"role {value}")
            elif in_article and name in ("class", "id") and value:
                # Headings are often given ids made from their words.
                if tag not in HEADINGS:
                    found += (w for w in value.split() if SKIPPED_IN_ARTICLE.fullmatch(w))
            elif name in ("class", "id") and value:
                if SKIPPED_NAMES.search(value) or HEADER_NAMES.search(value):
                    found += (w for w in value.split() if SKIPPED_NAMES.search(w) or HEADER_NAMES.search(w))
        yield from (name for name in found if name not in self.wrappers)

    def wrapper(self) -> str | None:
        """The name for which most of the page's text was left out, if it stands on the content."""
        if not self.left_out:
            return None
        name, size = self.left_out.most_common(1)[0]
        share = size / (size + sum(len(text) for text, _ in self.lines))
        if share > 0.5 and not self.tops.isdisjoint(((name, "h1"), (name, "main"))):
            return name
        others = any(reason is None for reason, _ in self.tops) or COMMENT_NAMES.search(name)
        return name if share >= (SURE_WRAPPER_SHARE if others else WRAPPER_SHARE) else None

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost ``tag`` and all that is open inside it."""
        if tag not in INLINE_TAGS and not self.skipping:
            self.end_line()
        while self.open:
            closed, number = self.open.pop()
            self.open_tags[closed] -= 1
            self.unread -= closed == "a" or closed in SKIPPED_TAGS
            if number:
                self.spans[number][1] = len(self.lines)
                if closed in HEADINGS:
                    self.open_headings.pop()
            if len(self.open) < self.skipping:
                self.skipping = 0
            if closed == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.texts.append(data)
            if self.only_links and data.strip():
                self.only_links = self.open_tags["a"] > 0
        elif self.reason and self.unread == self.unread_before:
            if text := data.strip():
                self.left_out[self.reason] += len(text)

    def held(self, element: int) -> range:
        """Positions of the lines inside an element."""
        start, end = self.spans[element]
        return range(start, len(self.lines) if end is None else end)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """``values`` under a Gaussian of the given width, with the ends held level."""
    reach = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def read_lines(html: str) -> LineReader:
    """The page's lines, with the names of its wrappers found out."""
    wrappers: frozenset[str] = frozenset()
    while True:
        reader = LineReader(wrappers)
        reader.feed(html)
        reader.close()
        reader.end_line()
        wrapper = reader.wrapper()
        if wrapper is None:
            return reader
        wrappers |= {wrapper}


def widened(region: int, reader: LineReader, strong: np.ndarray) -> int:
    """``region`` or the container around it that holds the rest of its article.

    ``strong`` says which lines have a high score of their own. A container that adds lines but
    none of the article ends the search; one that adds no lines at all is passed over.
    """
    inside, outer = reader.held(region), reader.parents[region]
    while outer:
        held = reader.held(outer)
        if outer in reader.containers and len(held) > len(inside):
            added = [i for i in (*range(held.start, inside.start), *range(inside.stop, held.stop)) if i not in reader.links]
            heads = {i: reader.headings[i] for i in added if i in reader.headings}
            if not (any(strong[i] for i in added) or "h1" in heads.values() or inside.start - 1 in heads):
                break
            region, inside = outer, held
        outer = reader.parents[outer]
    return region


def main_text(html: str, separator: str = "\n\n") -> str:
    """The page's main text, one block per line of content; empty if it has none."""
    reader = read_lines(html)
    lines = reader.lines
    if not lines:
        return ""
    size = np.array([len(text) for text, _ in lines], float)
    ratio = size / np.array([max(tags, 1) for _, tags in lines])
    score = smooth(ratio, SMOOTHING)
    least = min(score.mean(), score.std())
    before = np.concatenate([[0.0], np.cumsum(np.where(score >= least, size, 0.0))])
    spans = {e: reader.held(e) for e in reader.containers}
    enough = [e for e, held in spans.items() if before[held.stop] - before[held.start] >= REGION_SHARE * before[-1]]
    # Elements are numbered as they open: the outermost article, or else the innermost container.
    region = min((e for e in enough if reader.containers[e]), default=None)
    if region is None and enough:
        region = widened(max(enough), reader, ratio >= least)
    held = range(len(lines)) if region is None else reader.held(region)
    return separator.join(lines[i][0] for i in held)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per input row: ``id``, ``text`` and its length in code points, ``n_chars``.

    A null page counts as empty, and a page without content has an empty text. Repeated rows
    are read one by one; further columns are ignored.
    """

    def extract(pages: list[str]) -> dict[str, pa.Array]:
        texts = [main_text(page) for page in pages]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())}

    return per_text(text_rows(pages, id_col, html_col), "text string, n_chars long", extract)
