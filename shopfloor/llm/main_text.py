"""The main text of web pages, by two passes of block rules.

A page is cut into blocks at its block-level tags.  The first pass judges each
block by its share of stop words, its length and its share of linked text, and
leaves short ones open.  In the second pass an open block takes the label of
the nearest decided block of its section; a section without one falls back to
its kind.  Inside an ``article`` or ``main`` element, prose needs no stop words
to count, and only blocks made of links are dropped.  Menus, headers,
footers, sidebars, forms, scripts and parts named as adverts, notices or
comments never count.

White space in a block becomes one space, and blocks are joined by a newline.
Null pages and pages without main text give an empty text.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of the languages that pages are expected in.
STOP_WORDS = frozenset(
    "the of and to in a is that it for was on are as with his they be at this have from or by not but what all were we when can said there an which their "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec ou son lui nous comme mais on "
    "el que y los se del las por con no una su para es al lo como más pero sus le ha me si sin sobre este ya entre cuando todo esta ser son dos también".split()
)
_SKIPPED = frozenset("nav header footer aside form script style noscript template head title button select textarea svg iframe object canvas dialog menu".split())
_RAW = frozenset("script style noscript template textarea title svg iframe".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: For elements whose end tag may be missing: the open ones that a new one ends,
#: and the elements around them that it does not reach beyond.
_ENDS = (
    {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
    | dict.fromkeys(_BLOCKS - {"body", "html", "li", "dt", "dd", "td", "th", "tr", "tbody", "thead", "tfoot"}, {"p"})
)
_AROUND = frozenset("ul ol menu dl table article section main div blockquote body button".split())
#: Comments, declarations and tags.  A quote without a partner ends no later than the
#: tag's next ">", and a tag that the page's end cuts off reaches up to there.
_PAGE = re.compile(
    r"""<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+(?=>)|[^>]*)(?:>|\Z)""",
    re.S,
)
_NAMES = re.compile(r"""(?i)\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NOISE = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|cookies?|consent|notice|newsletter|subscribe|popup|modal|"
    r"comments?|disqus|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|related|share|sharing|social|toolbar|search|login|complementary|contentinfo)(?:$|[\s_-])"
)
_WORD = re.compile(r"[^\W\d_]+")
_SPACES = re.compile(r"\s+")


class Block:
    __slots__ = ("linked", "parts", "section", "size")

    def __init__(self, section: int):
        self.section, self.parts, self.size, self.linked = section, [], 0, 0


def page_blocks(page: str) -> tuple[list[tuple[str, float, int]], list[bool]]:
    """Blocks as (text, share of linked characters, section), and for each
    section whether it is an article.  Elements that never count are left out."""
    blocks, articles = [], [False]
    stack: list[tuple[str, bool, int]] = []
    block = Block(0)
    at = links = 0
    skipped = False

    def close() -> None:
        text = _SPACES.sub(" ", html.unescape("".join(block.parts))).strip()
        if text:
            blocks.append((text, block.linked / max(1, block.size), block.section))

    def add(end: int) -> None:
        if end > at and not skipped:
            block.parts.append(page[at:end])
            block.size += end - at
            block.linked += (end - at) * (links > 0)

    while tag := _PAGE.search(page, at):
        add(tag.start())
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _VOID:
            if not skipped:
                block.parts.append(" ")
            continue
        if name in _BLOCKS:
            close()
            block = Block(block.section)
        ended = {name} if tag[1] else _ENDS.get(name, ())
        for depth in range(len(stack) - 1, -1, -1) if ended else ():
            if stack[depth][0] in ended:
                _, skipped, section = stack[depth]
                del stack[depth:]
                block = block if section == block.section else Block(section)
                links = sum(x[0] == "a" for x in stack)
                break
            if not tag[1] and stack[depth][0] in _AROUND:
                break
        if tag[1]:
            continue
        if name in _RAW:
            end = re.compile(rf"(?i)</{name}\s*>").search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag[3].endswith("/"):
            continue
        stack.append((name, skipped, block.section))
        links += name == "a"
        named = " ".join(a or b or c for a, b, c in _NAMES.findall(tag[3]))
        if name in _SKIPPED and not (name == "header" and articles[block.section]) or named and name not in ("html", "body", "article", "main") and _NOISE.search(named):
            skipped = True
        elif name in ("article", "main"):
            articles.append(True)
            block = Block(len(articles) - 1)
    add(len(page))
    close()
    return blocks, articles


def main_text(page: str, stop_share: float = 0.2, long_chars: int = 140, link_share: float = 0.5) -> str:
    """The main text of one page."""
    blocks, articles = page_blocks(page)
    labels: list[bool | None] = []
    for text, linked, section in blocks:
        if linked > link_share:
            labels.append(False)
        elif len(text) < long_chars:
            labels.append(None)
        elif articles[section]:
            labels.append(True)
        else:
            found = _WORD.findall(text.lower())
            labels.append(sum(w in STOP_WORDS for w in found) >= stop_share * max(1, len(found)))
    nearest = nearest_labels(labels, [section for *_, section in blocks], articles)
    kept = [near if label is None else label for label, near in zip(labels, nearest, strict=True)]
    return "\n".join(text for (text, *_), keep in zip(blocks, kept, strict=True) if keep)


def nearest_labels(labels: list[bool | None], sections: list[int], articles: list[bool]) -> list[bool]:
    """For each block the label of the nearest decided one of its section, a
    kept one on a tie.  Link lists decide nothing for an article's blocks."""
    best: list[tuple[int, bool]] = [(len(labels) + 1, not articles[s]) for s in sections]
    for step in (1, -1):
        last: dict[int, int] = {}
        for k in range(len(labels))[::step]:
            if labels[k] or labels[k] is not None and not articles[sections[k]]:
                last[sections[k]] = k
            if (j := last.get(sections[k])) is not None:
                best[k] = min(best[k], (abs(j - k), not labels[j]))
    return [not dropped for _, dropped in best]


def extract_main_text(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of every whole page in column ``text``,
    which replaces a column of that name."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in column], pa.string())

    return pages.withColumn(text, extract(F.col(page)))
