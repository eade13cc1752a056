"""The main text of web pages by line-block distribution.

Markup is stripped to lines, one for each block of the page. Text lengths are
summed over a sliding window of lines: the sum surges where the article starts
and dives where it ends. Menus, footers, adverts, forms, notices and comments
are known by their markup and count as lines without text, so the sum dives
there too.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Markup: a comment, or a tag with its slash, name and attributes. Without attributes matched, a quoted value
#: has a < in it or the quotes are broken, and the tag's end is searched for by ``_tag_end``.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*>|<(/?)([a-zA-Z][^\s/<>]*)(?:((?:"[^"<]*"|'[^'<]*'|[^'"<>])*+)>)?""", re.S
)
VALUE_OR_END = re.compile(r"""=\s*(["'])|[<>]""")
TO_END = re.compile(r"[^<>]*>")
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea", "title", "noscript", "xmp")}

#: Tags within a line of text; every other tag starts a new line.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s"
    " samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = {"h1", "h2", "h3"}

#: Elements that never hold article text.
NEVER = set(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select"
    " style svg template textarea title video xmp".split()
)
#: Words that name something beside the article. A class, role or label does so if it has no words but these and ``PLAIN``.
BESIDE = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies discussion disqus footer gdpr header login masthead menu modal"
    " nav navbar navigation newsletter notice notification notifications overlay pager pagination popup promo"
    " promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor"
    " sponsored subscribe subscription toolbar widget widgets".split()
)
PLAIN = set(
    "area articles bar block body bottom box button buttons container content form global icons inner item items left"
    " link links list main media outer page post posts right section site thread top wrap wrapper".split()
)
#: Ids are mostly targets of links to a heading or section; in an article only these name something beside it.
BESIDE_IDS = set("ads comments disqus footer navbar pagination respond sidebar".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$|/)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

WINDOW = 3
SURGE = 120


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, character references decoded, white space as single spaces.

    A page that is NULL, empty or without an article gives the empty text.
    Where a page marks its article, text elsewhere counts as no text, and links inside count in full.
    """
    tags = _tags(page or "")
    ends = _ends(tags)
    articles = [
        (at, ends.get(at, len(tags)))
        for at, (_, _, closing, name, attributes) in enumerate(tags)
        if name in ("article", "main") and not closing and not _names_beside(attributes, False)
    ]
    lines = _lines(page or "", tags, ends, articles)
    marked = [(text, len(text)) if inside else ("", 0) for text, _, inside in lines]
    if any(length for _, length in marked):
        found = _between_surge_and_dive(marked, surge=1)
    else:
        found = _between_surge_and_dive([(text, length) for text, length, _ in lines], SURGE)
    return "\n".join(text for text in found if text)


def _between_surge_and_dive(lines: list[tuple[str, int]], surge: int) -> list[str]:
    """The lines of each stretch from a surge to the next dive.

    A dive is a window of lines without text. A stretch counts if its fullest
    window reaches ``surge`` characters; if none does, the fullest stretch counts.
    """
    stretches: list[tuple[int, list[str]]] = []
    start, last = None, 0
    for at, (_, length) in enumerate([*lines, *[("", 0)] * WINDOW]):
        if length:
            start = at if start is None else start
            last = at
        elif start is not None and at - last >= WINDOW:
            inside = lines[start : last + 1]
            fullest = max(sum(n for _, n in inside[k : k + WINDOW]) for k in range(len(inside)))
            stretches.append((fullest, [text for text, _ in inside]))
            start = None
    least = min(surge, max((fullest for fullest, _ in stretches), default=0))
    return [text for fullest, texts in stretches if fullest >= least for text in texts]


def _tags(page: str) -> list[tuple[int, int, bool, str, str]]:
    """(start, end, closing, name, attributes) of all markup; comments and scripts have no name."""
    tags, at = [], 0
    quotes: set[int] = set()
    while found := MARKUP.search(page, at):
        name, at = (found[2] or "").lower(), found.end()
        attributes = found[3] or ""
        if name and found[3] is None:
            end = _tag_end(page, at, quotes)
            if end is None:
                continue
            attributes, at = page[at : end - 1], end
        if name in RAW and not found[1]:
            end = RAW[name].search(page, at)
            name, at = "", end.end() if end else len(page)
        tags.append((found.start(), at, bool(found[1]), name, attributes))
    return tags


def _tag_end(page: str, start: int, quotes: set[int]) -> int | None:
    """The end of a tag whose attributes begin at ``start``; None if it isn't a tag.

    Quoted values are read to their closing quote, however long. ``quotes`` keeps the
    opening quotes read so far: none is read twice, so a page takes linear time.
    """
    at = start
    while found := VALUE_OR_END.search(page, at):
        if not found[1]:
            if found[0] == ">":
                return found.end()
            break
        if found.end() in quotes:
            break
        quotes.add(found.end())
        at = page.find(found[1], found.end()) + 1
        if not at:
            break
    plain = TO_END.match(page, start)
    return plain.end() if plain else None


def _ends(tags: list) -> dict[int, int]:
    """For each opening tag that is closed, the index of its closing tag."""
    ends: dict[int, int] = {}
    waiting: dict[str, list[int]] = {}
    for at, (_, _, closing, name, _) in enumerate(tags):
        if closing:
            if waiting.get(name):
                ends[waiting[name].pop()] = at
        elif name and name not in VOID:
            waiting.setdefault(name, []).append(at)
    return ends


def _names_beside(attributes: str, in_article: bool) -> bool:
    """Whether a whole class, id, role or label names something beside the article, not just a part of a longer one.

    An article may have a header of its own.
    """
    for kind, value in ATTRIBUTE.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in WORDS.findall(name)}
            found = words & (BESIDE_IDS if in_article and kind.lower() == "id" else BESIDE)
            if found and words <= BESIDE | PLAIN and not (in_article and found == {"header"}):
                return True
    return False


def _lines(page: str, tags: list, ends: dict, articles: list) -> list[tuple[str, int, bool]]:
    """Every block's text, its length outside links (headings count in full), and whether it lies in a marked article.

    An element beside the article is one block without text.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked, in_link, in_heading, article_end = 0, False, False, -1
    ends_of_articles = dict(articles)

    def finish(at: int) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, max(0, len(text) - linked), at <= article_end))
        parts.clear()
        linked = 0

    at = position = 0
    while at < len(tags):
        start, end, closing, name, attributes = tags[at]
        parts.append(page[position:start])
        linked += len(parts[-1].strip()) if in_link else 0
        block = name and name not in INLINE
        if block:
            finish(at)
        if not closing and name and _beside(at, name, attributes, ends, articles, at <= article_end):
            at, position = _past(at, tags, ends, len(page))
            if block:
                lines.append(("", 0, False))
            continue
        if name == "a":
            in_link = not closing and not in_heading
        elif name in HEADINGS:
            in_heading = not closing
        elif name == "br":
            parts.append(" ")
        elif articles and name in ("article", "main") and not closing:
            article_end = max(article_end, ends_of_articles.get(at, -1))
        in_link = in_link and not block
        at, position = at + 1, end
    parts.append(page[position:])
    finish(len(tags))
    return lines


def _beside(at: int, name: str, attributes: str, ends: dict, articles: list, in_article: bool) -> bool:
    """Whether the element that tag ``at`` opens is something beside the article."""
    if name in NEVER or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if not _names_beside(attributes, in_article) and not HIDDEN.search(attributes):
        return False
    return not any(at < first < ends.get(at, at) for first, _ in articles)


def _past(at: int, tags: list, ends: dict, length: int) -> tuple[int, int]:
    """The tag and the position after an element; one that is never closed ends at the next block."""
    name = tags[at][3]
    if name in VOID:
        return at + 1, tags[at][1]
    end = ends.get(at)
    if end is None or name == "p":
        following = (k for k in range(at + 1, len(tags)) if tags[k][3] and tags[k][3] not in INLINE)
        end = next(following, None)
        if end is None:
            return len(tags), length
        if not (tags[end][2] and tags[end][3] == name):
            return end, tags[end][0]
    return end + 1, tags[end][1]


def page_text(page: str | Column) -> Column:
    """``main_text`` as a column expression."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return extract(page)
