"""Extract the main text of web pages by deducing each site's template.

Pages of one site are filled in from one template, or from one for each layout.
Blocks of text that occur equally often on the same pages share an occurrence
vector and form an equivalence class. A class that recurs on enough pages belongs
to the template, as far as its members keep one order and one slot of the classes
around them. What remains are the slots that the site fills with content, less
those in menus, adverts and other furniture; article and main elements tell which
of these slots hold the main text.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.llm.joins import sent_if_small
from storeflow.llm.scratch import Scratch
from storeflow.llm.url_filter import url_parts

PAGES_TOGETHER = 64  # pages of a site whose template is deduced at once
LEAST_PAGES = 4  # different pages that a template needs as evidence
LEAST_SHARE = 0.1  # share of the pages on which a class of blocks must recur; half of them inside articles
LEAST_WORDS = 3  # words of a class that recurs on fewer than half of the pages
PARAGRAPH = 200  # characters from which a block is a paragraph of prose

_PIECE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>?|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>",
    re.S | re.I,
)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav aside footer form head menu dialog button select iframe object svg".split())
_CONTENT = frozenset(("article", "main"))
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Whole class names, ids and roles that mark furniture; names of a layout such as no-sidebar don't.
_FURNITURE_LABEL = re.compile(
    r"(?<!\S)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|user|reader|post|article|related|cookies?|ad|google|social|email|sticky)[_-])*"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|footer|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|replies|share|sidebar|social|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-](?:area|bar|block|body|box|buttons?|container|content|form|inner|items?|links?|lists?|section|signup|slot|unit|wrap|wrapper|articles|posts|stories|\d+))*(?!\S)",
    re.I,
)


@dataclass(frozen=True)
class Block:
    """A run of text between block tags, with the path of its open elements."""

    path: tuple[str, ...]
    text: str
    in_content: bool


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks outside furniture, in order, character references decoded and white space made single.

    An element around the page's article is no furniture, whatever its label.
    """
    blocks, around = _blocks_outside(page, frozenset())
    if around:
        more, _ = _blocks_outside(page, around)
        seen, found = (sum(len(b.text) for b in x if b.in_content) for x in (blocks, more))
        # less text than in the articles already seen: teasers in a sidebar
        if found >= 2 * seen:
            return more
    return blocks


def _blocks_outside(page: str, wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """Text blocks outside furniture, and where the furniture that holds an article begins; ``wrappers`` begin no furniture."""
    blocks: list[Block] = []
    around: set[int] = set()
    open_: list[tuple[str, bool, bool, int]] = []  # name, furniture, content, place
    held: list[str] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(tuple(x[0] for x in open_ if x[0] not in _INLINE), text, any(x[2] for x in open_)))

    at = 0
    for piece in _PIECE.finditer(page):
        hidden = any(x[1] for x in open_)
        if not hidden and piece.start() > at:
            held.append(page[at : piece.start()])
        at = piece.end()
        name = (piece[3] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            flush()
        if piece[2]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            # a stray closing tag inside an article doesn't end what stands around the article
            if depth is not None:
                if any(x[1] for x in open_[depth:]) != hidden:
                    flush()
                del open_[depth:]
        elif name not in _VOID:
            if name in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_ and open_[-1][0] == name:
                open_.pop()
            content = name in _CONTENT
            label = " ".join(next(filter(None, m), "") for m in _LABEL.findall(piece[4])) if piece[4] else ""
            inside = any(x[2] for x in open_)
            labelled = bool(label and _FURNITURE_LABEL.search(label))
            furniture = name in _FURNITURE or (name == "header" and not inside) or (labelled and not content)
            if name in ("html", "body") or piece.start() in wrappers:
                furniture = False
            if furniture and not hidden:
                flush()
            if hidden and content and not labelled:
                holders = [x for x in open_ if x[1]]
                # an article in a nav or aside is a teaser
                if name == "main" or all(x[0] == "form" or x[0] not in _FURNITURE for x in holders):
                    around.update(x[3] for x in holders)
            open_.append((name, furniture, content, piece.start()))
    if not any(x[1] for x in open_):
        held.append(page[at:])
    flush()
    return blocks, frozenset(around)


def _in_order(members: list[Block], places: dict[Block, int]) -> list[Block]:
    """The longest run of ``members`` that the page holds in the same order."""
    ends: list[int] = []  # the smallest last place of a run of each length
    last: list[int] = []
    before = [-1] * len(members)
    for i, block in enumerate(members):
        at = bisect_left(ends, places[block])
        before[i] = last[at - 1] if at else -1
        ends[at : at + 1] = [places[block]]
        last[at : at + 1] = [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(members[i])
        i = before[i]
    return run[::-1]


def _valid_members(members: list[Block], pages: list[dict[Block, int]], template: set[Block]) -> list[Block]:
    """Members that keep one order on all these pages and one slot of the template around them."""
    around = [b for b in pages[0] if b in template and all(b in p for p in pages)]
    slots = [sorted(p[b] for b in around) for p in pages]
    members = [b for b in members if len({bisect_left(s, p[b]) for s, p in zip(slots, pages, strict=True)}) == 1]
    members.sort(key=pages[0].__getitem__)
    for page in pages[1:]:
        members = _in_order(members, page)
    return members


def _surplus(page: list[Block], recurring: set[Block]) -> tuple[int, int]:
    """How much more text the page shares than it has of its own: text of articles, and paragraphs elsewhere."""
    own = sum(len(b.text) for b in page if b not in recurring)
    shared = [b for b in page if b in recurring]
    return sum(len(b.text) for b in shared if b.in_content) - own, sum(len(b.text) for b in shared if not b.in_content and len(b.text) >= PARAGRAPH) - own


def template_blocks(pages: list[list[Block]]) -> set[Block]:
    """Blocks of text that belong to the template of these pages, or to that of one of their layouts."""
    different = list({tuple(p): p for p in pages if p}.values())
    if len(different) < LEAST_PAGES:
        return set()
    seen: dict[Block, list[tuple[int, int]]] = defaultdict(list)
    for i, page in enumerate(different):
        for block, n in Counter(page).items():
            seen[block].append((i, n))
    enough = max(LEAST_PAGES, len(different) * LEAST_SHARE)
    classes: dict[tuple[tuple[int, int], ...], list[Block]] = defaultdict(list)
    for block, vector in seen.items():
        # a sentence that some articles share is part of them
        if len(vector) >= enough and not (block.in_content and 2 * len(vector) < len(different)):
            classes[tuple(vector)].append(block)
    places = [{b: i for i, b in enumerate(dict.fromkeys(p))} for p in different]
    recurring = {b for members in classes.values() for b in members}
    surplus = [_surplus(p, recurring) for p in different]
    template: set[Block] = set()
    for vector, members in sorted(classes.items(), key=lambda x: (-len(x[0]), sum(n for _, n in x[0]))):
        holders = [places[i] for i, _ in vector]
        # a word or two may recur on some pages by chance
        if 2 * len(vector) < len(different) and sum(len(b.text.split()) for b in members) < LEAST_WORDS:
            continue
        # pages that share more than they differ in are copies of one text, which is no template
        copied_inside, copied_outside = (median(surplus[i][k] for i, _ in vector) > 0 for k in (0, 1))
        members = [b for b in members if not (copied_inside if b.in_content else copied_outside)]
        template.update(_valid_members(members, holders, template))
    return template


def main_text(blocks: list[Block], template: set[Block]) -> str:
    """Join what fills the template's slots: those in articles if they hold most of that text, else all."""
    slots = [b for b in blocks if b not in template]
    marked = [b for b in slots if b.in_content]
    # short articles beside a longer text are teasers
    if 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in slots):
        slots = marked
    return " ".join(b.text for b in slots)


def _extract(table: pa.Table) -> pa.Table:
    pages = [text_blocks(page or "") for page in table.column("html").to_pylist()]
    template = template_blocks(pages)
    texts = pa.array([main_text(p, template) for p in pages], pa.string())
    return table.select(["id", "url"]).append_column("text", texts)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` for every page.

    ``text`` joins the blocks of main text with single blanks. It leaves out menus,
    page headers, footers, sidebars, notices, adverts, forms, reader comments,
    scripts and styles, and text that a site's template repeats, inside articles too.
    Where ``article`` or ``main`` elements hold at least half of what is left, only
    their text is kept. Null or empty html gives an empty text. Every row is returned once, repeated
    rows and null ids and urls included; other columns are ignored. Large
    sites are dealt into groups of about 64 pages. A table of these sites goes to
    the folder named by ``spark.checkpoint.dir``.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url_parts(F.col(url_col))[0].alias("site"))
    sizes = source.groupBy("site").agg(F.ceil(F.count("*") / PAGES_TOGETHER).alias("groups")).where("groups > 1")
    # sent to every task, so that the pages themselves are dealt out only once
    large = sent_if_small(Scratch(pages.sparkSession, "extract_main_text").save(sizes))
    kinds = {f.name: f.dataType.simpleString() for f in source.schema}
    return (
        source.join(large, "site", "left")
        # one key of both, or all parts of a large site would stay in the task that joined the site
        .groupBy(F.concat_ws(" ", F.pmod(F.xxhash64("id", "url"), F.coalesce("groups", F.lit(1))), "site"))
        .applyInArrow(_extract, f"id {kinds['id']}, url {kinds['url']}, text string")
        .select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
    )
