"""Extracts the main text of web pages, from the container that most pages of a host agree on."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.lookups import with_lookup

# A comment, an element whose content is not text of the page, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of these kinds when they start.
CLOSES = {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"},
}
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th".split())
NOISE_TAGS = frozenset("nav header footer aside form button select menu dialog head".split())
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "cookie cookies disqus footer form header menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Noise names that articles also use for their own parts, such as a table-widget. With other words they count only for
# elements that are mostly links.
SHARED_NAMES = frozenset("banner footer form header menu navigation notice notices related search share sharing social widget".split())
# Words that only tell where an element is or that it holds something. An id of other words names a subject.
PLACE_WORDS = frozenset(
    "0 area article bar bottom block body box column container content entry first group holder inner item js last latest left list "
    "main new outer page panel post primary recent right row secondary section side site text title top unit user wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# First words of names that say what a page has or is about, not what the element is: has-sidebar, category-social.
ABOUT = frozenset("has no with without is category tag format".split())
MAIN_TAGS = frozenset(["article", "main"])
# Elements that can be around a whole page whatever they are named.
AROUND_TAGS = frozenset(["html", "body", "form"])
NEVER_AROUND = NOISE_TAGS - AROUND_TAGS
AROUND = 4
# Elements that stand beside the article, in what holds the whole page.
FRAME_TAGS = frozenset(["nav", "aside", "footer"])
PASSED_UP = 0.8


@dataclass(slots=True)
class Element:
    """An open or closed element: its tag and classes from the root on, if it is noise by its tag or names (or would be
    if it is mostly links), and the depth of the innermost noise."""

    parent: int
    tag: str
    path: str
    depth: int
    noisy: bool
    noisy_links: bool = False
    noise: int = 0


@dataclass(slots=True)
class Page:
    """A page as elements and blocks of text; a block's pieces are (element, in a link, text)."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "", "", 0, False)])
    blocks: list[list[tuple[int, bool, str]]] = field(default_factory=list)


def parse(html: str) -> Page:
    """Reads a page as browsers do: unclosed and stray tags do no harm."""
    page = Page()
    elements, block, current, at = page.elements, [], 0, 0

    def close(tags: set[str], until: frozenset[str] = frozenset()) -> None:
        """Closes the innermost open element of those tags and all inside it, if no element of ``until`` is between."""
        nonlocal current
        place = current
        while place and elements[place].tag not in tags and elements[place].tag not in until:
            place = elements[place].parent
        if place and elements[place].tag in tags:
            current = elements[place].parent

    def add_text(text: str) -> None:
        if text:
            place = current
            while place and elements[place].tag in INLINE and elements[place].tag != "a":
                place = elements[place].parent
            block.append((current, elements[place].tag == "a", text))

    for markup in MARKUP.finditer(html):
        add_text(html[at : markup.start()])
        at = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if tag == "br":
            add_text(" ")
            continue
        if tag not in INLINE and block:
            page.blocks.append(block)
            block = []
        if markup["end"]:
            close({tag})
            continue
        if tag not in INLINE:
            close({"p"}, frozenset(["table", "article", "section", "div", "button"]))
        if tag in CLOSES:
            close(CLOSES[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
        if tag not in EMPTY:
            elements.append(_element(tag, markup["rest"], current, elements[current]))
            current = len(elements) - 1
    add_text(html[at:])
    if block:
        page.blocks.append(block)
    mark_link_lists(page)
    mark_noise(page)
    return page


def _element(tag: str, rest: str, parent: int, above: Element) -> Element:
    names: dict[str, list[str]] = {}
    for key, value in NAMES.findall(rest) if rest else ():
        names[key.lower()] = unescape(value.strip("\"'")).lower().split()
    classes = "".join(f".{re.sub('[0-9]+', '0', name)}" for name in sorted(names.get("class", ())))
    sure = maybe = False
    for key, found in names.items() if tag not in HEADINGS else ():
        for name in found:
            parts = re.split(r"[-_:]+", re.sub("[0-9]+", "0", name))
            # An article's names tell its subject too, so only their first words count.
            words = set(parts[:1] if tag in MAIN_TAGS else parts)
            noise = words & NOISE_NAMES
            if noise and parts[0] not in ABOUT:
                plain = words <= NOISE_NAMES | PLACE_WORDS
                sure |= plain or key != "id" and not noise <= SHARED_NAMES
                maybe |= not plain
    return Element(parent, tag, f"{above.path}/{tag}{classes}", above.depth + 1, tag in NOISE_TAGS or sure, maybe and not sure)


def mark_link_lists(page: Page) -> None:
    """Makes elements noise that have a name of noise among others, if they hold more text in links than outside."""
    elements = page.elements
    if not any(element.noisy_links for element in elements):
        return
    outside = [0] * len(elements)
    for block in page.blocks:
        for place, linked, text in block:
            outside[place] += -len(text.strip()) if linked else len(text.strip())
    for place in range(len(elements) - 1, 0, -1):
        elements[place].noisy |= elements[place].noisy_links and outside[place] < 0
        outside[elements[place].parent] += outside[place]


def mark_noise(page: Page) -> None:
    """Sets the depth of the innermost noise for all elements.

    An element that is around the article is no noise, whatever its names: it has several times the running text
    that is outside noise, and it is a form or the body or holds a main heading or an article.
    """
    elements = page.elements
    holder, chars, titled = [0] * len(elements), [0] * len(elements), [False] * len(elements)
    for place, element in enumerate(elements):
        holder[place] = place if element.noisy or not place else holder[element.parent]
        if element.tag == "h1" or element.tag in MAIN_TAGS:
            titled[holder[place]] = True
    for block in page.blocks:
        for place, linked, text in block:
            if not linked:
                chars[holder[place]] += len(text.strip())
    # Sums over all noise inside noise; parents come before their children.
    inside: dict[int, list[int]] = defaultdict(list)
    total = chars.copy()
    for place in range(len(elements) - 1, 0, -1):
        if elements[place].noisy:
            outer = holder[elements[place].parent]
            inside[outer].append(place)
            if outer:
                total[outer] += total[place]
                titled[outer] |= titled[place]
    clean, waiting = chars[0], []
    for place in inside[0]:
        heappush(waiting, (-total[place], place))
    while waiting:
        size, place = heappop(waiting)
        element = elements[place]
        if -size <= AROUND * clean:
            break
        if element.tag not in NEVER_AROUND and (element.tag in AROUND_TAGS or titled[place]):
            element.noisy = False
            clean += chars[place]
            for inner in inside[place]:
                heappush(waiting, (-total[inner], inner))
    for element in elements[1:]:
        element.noise = element.depth if element.noisy else elements[element.parent].noise


def container_scores(page: Page) -> dict[int, float]:
    """Score of each container: its own characters outside links and noise, and a share of what it holds further in."""
    own: dict[int, float] = defaultdict(float)
    for block in page.blocks:
        for place, linked, text in block:
            element = page.elements[place]
            if not linked and not element.noise:
                while place and (element.tag in TEXT_BLOCKS or element.tag in INLINE):
                    place = element.parent
                    element = page.elements[place]
                own[place] += len(text.strip())
    scores = defaultdict(float)
    for place, score in own.items():
        while place >= 0:
            scores[place] += score * (2 if page.elements[place].tag in MAIN_TAGS else 1)
            score *= PASSED_UP
            place = page.elements[place].parent
    return scores


def best_path(page: Page) -> tuple[str, float]:
    """Path of the page's best container, the innermost of equals, and its score as a share of the page's scores.

    ("", 0) if there is no text.
    """
    scores = container_scores(page)
    best = max(scores, key=lambda place: (scores[place], page.elements[place].depth, -place), default=0)
    return (page.elements[best].path, scores[best] / sum(scores.values())) if scores.get(best) else ("", 0.0)


def whole_article(page: Page, path: str) -> set[int]:
    """The containers at ``path``, or the outermost element around them that adds text of the article.

    That is text directly in it, a main heading that they lack, or sections beside them. Sections count only
    inside what is no frame of a whole page, with a sidebar or both a menu and a footer, as there they can be anything.
    """
    elements = page.elements
    found = [place for place, element in enumerate(elements) if element.path == path]
    if not found:
        return set()
    # From the first container to the root; for each element, the innermost of these that holds it.
    around, place = set(), found[0]
    while place >= 0:
        around.add(place)
        place = elements[place].parent
    joint, inside, headed = [0] * len(elements), [False] * len(elements), False
    beside: dict[int, set[str]] = defaultdict(set)
    noise = max(elements[place].noise for place in found)
    for place, element in enumerate(elements):
        joint[place] = place if place in around else joint[element.parent]
        inside[place] = element.path == path or place > 0 and inside[element.parent]
        if element.tag in FRAME_TAGS and joint[place] != found[0]:
            beside[joint[place]].add(element.tag)
        headed |= inside[place] and element.tag == "h1"
    frame = max((top for top, tags in beside.items() if "aside" in tags or len(tags) > 1), default=0)
    outermost = found[0]
    for block in page.blocks:
        for place, linked, text in block:
            top = joint[place]
            if linked or inside[place] or top >= outermost or max(noise, elements[place].noise) > elements[top].depth:
                continue
            if not any(map(str.isalnum, unescape(text))):
                continue
            heading = False
            while place != top and (elements[place].tag in TEXT_BLOCKS or elements[place].tag in INLINE):
                heading |= elements[place].tag == "h1"
                place = elements[place].parent
            page_wide = elements[top].tag in ("", "html", "body") or top <= frame
            if place == top or heading and not headed or not page_wide:
                outermost = top
    return set(found) if outermost == found[0] else {outermost, *found}


def main_text(page: Page, path: str) -> str:
    """Text of the article whose containers are at ``path``, without the noise inside it, one line a block."""
    tops = whole_article(page, path)
    depth_of: dict[int, int | None] = {}

    def container(place: int) -> int | None:
        if place not in depth_of:
            element = page.elements[place]
            outer = container(element.parent) if element.parent >= 0 else None
            depth_of[place] = element.depth if outer is None and place in tops else outer
        return depth_of[place]

    lines = []
    for block in page.blocks:
        kept = []
        for place, _, text in block:
            depth = container(place)
            if depth is not None and page.elements[place].noise <= depth:
                kept.append(text)
        if line := " ".join(unescape("".join(kept)).split()):
            lines.append(line)
    return "\n".join(lines)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html) with its main text.

    First every page votes for the path (tags and classes, digits made equal) of the container that holds most of
    its running text. A vote counts more the more clearly that container leads, and no more for a longer page. Each
    host's winner is then read from all its pages, with the title, lead and sections around it; a page without such a
    container uses its own best. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and comments are left out wherever they are.

    White space in a block becomes one space, blocks are lines. Null and empty pages have an empty text; pages
    without a host vote together; repeated rows are kept. Other columns are not read.
    """

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [best_path(parse(html or "")) for html in batch["html"].to_pylist()]
            paths, scores = zip(*votes) if votes else ((), ())
            arrays = [batch["host"], pa.array(paths, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["host", "path", "score"])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"].to_pylist(), batch["path"].to_pylist()):
                page = parse(html or "")
                texts.append((path and main_text(page, path)) or main_text(page, best_path(page)[0]))
            arrays = [batch["page_id"], batch["url"], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["page_id", "url", "text"])

    host = F.lower(F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    winners = (
        hosted.select("host", "html")
        .mapInArrow(voted, "host string, path string, score double")
        .where("path != ''")
        .groupBy("host", "path")
        .agg(F.sum("score").alias("score"))
        .groupBy("host")
        .agg(F.max(F.struct("score", "path"))["path"].alias("path"))
    )
    id_type = pages.schema["page_id"].dataType.simpleString()
    return with_lookup(hosted, winners, ["host"]).select("page_id", "url", "html", "path").mapInArrow(
        extracted, f"page_id {id_type}, url string, text string"
    )


def page_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
