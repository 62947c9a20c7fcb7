"""The main text of web pages by two passes over their blocks.

The first pass decides clear blocks: nothing but links speaks against a block, a long
text with function words for it.  In languages whose function words aren't known here, length
alone does.  Short or odd blocks stay open.  The second pass gives open blocks the verdict of the nearest decided ones.
What stands in menus, headers, footers, sidebars, notices, adverts, forms, scripts
or reader comments is left out by its markup.  A class or id can also name such a part
on a wrapper around the article, so the place that holds the most text is never left out for it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsight.llm.stored import read_corpus
from jobsight.llm.words import portions

#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset("""
a an and are as at be by for from in is it not of on or that the this to was were will with
als auch auf aus bei das dem den der des die ein eine einen er es für im ist mit nicht sich sie und von zu zum zur
au aux avec ce dans de des du elle en est et il la le les ne nous par pas pour que qui se sur un une
al como con del el ella es esta la las lo los más no para pero por que se sin su sus un una y
""".split())
#: Elements that end a block of text.
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th
thead title tr ul
""".split())
#: Elements whose text is never part of an article, and those whose content isn't markup.
OUTSIDE = frozenset("aside button dialog fieldset footer form head header menu nav select".split())
RAW = "script|style|template|noscript|svg|iframe|textarea|object"
#: Words in a class, id or role that mark an element as something beside the article.
MARKS = frozenset("""
ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent cookie
cookies discussion disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination
pager popup promo promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe
toolbar widget widgets
""".split())
#: Of these, parts of a page; inside a longer name ("fixed-header") they often tell how a wrapper is laid out.
PARTS = frozenset("""
banner breadcrumb breadcrumbs footer header masthead menu nav navbar navigation sidebar toolbar widget widgets
""".split())
#: Beginnings of class names that say what an element holds or is about, not what it is.
ABOUT = ("has-", "with-", "category-", "tag-")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; their end tags leave open what began inside them.
INLINE = frozenset("""
a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var
""".split())
#: Elements that need no end tag: the starts that end them, and the elements that keep them open when they stand between.
UNENDED = {
    "head": (BLOCKS - {"head", "title"}, ()), "p": (BLOCKS, ("button",)), "a": ({"a"}, ()), "li": ({"li"}, ("ol", "ul", "menu")),
    "dt": ({"dt", "dd"}, ("dl",)), "dd": ({"dt", "dd"}, ("dl",)), "td": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)),
    "th": ({"td", "th", "tr", "tbody", "tfoot"}, ("table",)), "tr": ({"tr", "tbody", "tfoot"}, ("table",)),
    "thead": ({"tbody", "tfoot"}, ("table",)), "tbody": ({"tbody", "tfoot"}, ("table",)),
}
ENDED_BY = {start: [(name, around) for name, (starts, around) in UNENDED.items() if start in starts] for start in BLOCKS | {"a"}}
LONG, LEAST_DENSITY, MOST_LINKED = 60, 0.12, 0.4
#: Characters of scripts without spaces between words (Thai to Khmer, Chinese, Japanese); each says as much as three letters.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>"
    r"|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
WORD = re.compile(r"[^\W\d_]+")


class Place(NamedTuple):
    """The article or main element around, the marked elements around, and the innermost that hides its text; 0 for none."""

    article: int = 0
    marks: int = 0
    hidden: int = 0


class Block(NamedTuple):
    """A block's text, how many characters of it are inside links, and whether it has words outside of them."""

    text: str
    linked: int
    own_words: bool
    place: Place


def _marks(name: str, attributes: str) -> tuple[bool, bool]:
    """Whether class, id or role mark the element as something beside the article, and whether it may yet be a wrapper."""
    if name in ("html", "body", "main"):
        return False, False
    names = [n for value in NAMED.findall(attributes) for n in value.lower().strip("\"'").split() if not n.startswith(ABOUT)]
    marks = {w for n in names for w in re.split(r"[^a-z]+", n)} & MARKS
    return bool(marks), marks <= PARTS and marks.isdisjoint(names)


def blocks_of(page: str) -> list[Block]:
    """The page's blocks in order, without what stands beside the article: text with white space joined, characters inside links.

    A marked element hides its text, but not that of an article inside it, nor any when it holds the page's main heading.
    """
    found: list[Block] = []
    parts: list[str] = []
    # Open elements: name, whether it is left out, and the place around it. Ended inline elements have no name.
    stack: list[tuple[str, bool, Place]] = []
    depths: defaultdict[str, list[int]] = defaultdict(list)
    # Per element that hides its text the one around it, and whether it holds a main heading.
    hiding, headed = [0], [True]
    linked, own_words, in_link, articles, place, beside = 0, False, False, 0, Place(), 0

    def close() -> None:
        nonlocal linked, own_words
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, min(linked, len(text)), own_words, place))
        parts.clear()
        linked, own_words = 0, False

    def add(raw: str) -> None:
        nonlocal linked, own_words
        if raw and not beside:
            text = html.unescape(raw)
            parts.append(text)
            if in_link:
                linked += len(text.strip())
            else:
                own_words = own_words or WORD.search(text) is not None

    def last(name: str) -> int:
        """The place of the innermost open element of that name, -1 for none."""
        return depths[name][-1] if depths[name] else -1

    def end(depth: int) -> None:
        nonlocal place, beside
        name, aside, _ = stack[depth]
        if name in INLINE:
            beside -= aside
            depths[name].pop()
            stack[depth] = ("", False, place)
            while stack and not stack[-1][0]:
                stack.pop()
            return
        while len(stack) > depth:
            name, aside, around = stack.pop()
            beside -= aside
            if name:
                depths[name].pop()
                if name not in INLINE and place != around:
                    close()
                    place = around

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name == "a":
            in_link = not token[2]
        elif name == "br":
            parts.append(" ")
        if name in BLOCKS:
            close()
            in_link = False
        if not token[2]:
            for ended, around in ENDED_BY.get(name, ()):
                depth = last(ended)
                if depth >= 0 and all(last(a) < depth for a in around):
                    end(depth)
        if not name or name in VOID:
            continue
        if token[2]:
            depth = last(name)
            if depth >= 0:
                end(depth)
        elif not token[4].endswith("/"):
            marked, wrapper = _marks(name, token[4])
            aside = name in OUTSIDE and not (name == "header" and place.article) or marked and name in INLINE
            depths[name].append(len(stack))
            stack.append((name, aside, place))
            beside += aside
            if name in ("article", "main"):
                articles += 1
                place = Place(articles, place.marks)
            if marked and name not in INLINE:
                close()
                place = place._replace(marks=place.marks + 1)
                if not wrapper:
                    hiding.append(place.hidden)
                    headed.append(False)
                    place = place._replace(hidden=len(hiding) - 1)
            if name == "h1" and not beside:
                around = place.hidden
                while not headed[around]:
                    headed[around] = True
                    around = hiding[around]
    add(page[at:])
    close()
    return [block for block in found if headed[block.place.hidden]]


class Measured(NamedTuple):
    """Whether a block is long, mostly links, and how many of its words are function words."""

    long: bool
    linked: bool
    function_words: int
    words: int


def _measured(block: Block) -> Measured:
    words = WORD.findall(block.text.lower())
    return Measured(len(block.text) + 2 * len(UNSPACED.findall(block.text)) >= LONG,
                    block.linked > MOST_LINKED * len(block.text), sum(w in FUNCTION_WORDS for w in words), len(words))


def _verdicts(blocks: list[Block]) -> list[bool | None]:
    """True for text, False for boilerplate, None for open."""
    measured = [_measured(block) for block in blocks]
    prose = [m for m in measured if m.long and not m.linked]
    # Long texts with hardly any listed word are in another language.
    known = sum(m.function_words for m in prose) >= LEAST_DENSITY / 2 * sum(m.words for m in prose)
    found: list[bool | None] = []
    for block, m in zip(blocks, measured, strict=True):
        if m.linked:
            found.append(None if block.own_words else False)
        else:
            found.append(m.long and (not known or m.function_words >= LEAST_DENSITY * max(1, m.words)) or None)
    return found


def main_text(page: str | None) -> str:
    """The blocks of the article, joined by blank lines; empty for a page without any.

    Blocks inside more marked elements than the place with the most text stand beside the article.  Where that
    place is in an article or main element, or one without marks around it has text, only blocks inside such elements count.
    """
    blocks = blocks_of(page or "")
    judged = list(zip(blocks, _verdicts(blocks), strict=True))
    sizes: Counter[Place] = Counter()
    for block, verdict in judged:
        sizes[block.place] += len(block.text) if verdict else 0
    inside = [p for p in sizes if p.article] or [Place()]
    most = max(sizes, key=lambda p: (sizes[p], -p.marks)) if any(sizes.values()) else min(inside, key=lambda p: p.marks)
    judged = [(b, v) for b, v in judged if b.place.marks <= most.marks]
    if most.article or any(p.article and not p.marks for p in sizes):
        judged = [(b, v) for b, v in judged if b.place.article]
    verdicts = [v for _, v in judged]
    # Where nothing was found to be text, links say nothing about the other blocks.
    decided = [i for i, v in enumerate(verdicts) if v is not None] if any(verdicts) else []
    kept, after = [], 0
    for i, (block, _) in enumerate(judged):
        verdict = verdicts[i]
        if verdict is None:
            while after < len(decided) and decided[after] < i:
                after += 1
            near = decided[max(0, after - 1):after + 1]
            # Without any decided block, an article's blocks are its text; equally near ones must not both object.
            distance = min((abs(i - j) for j in near), default=0)
            verdict = any(verdicts[j] for j in near if abs(i - j) == distance) if near else block.place.article > 0
        if verdict:
            kept.append(block.text)
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, key: str) -> DataFrame:
    """(key, text) per page; a null page gives an empty text."""
    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(texts, pa.string())], [key, "text"])

    return pages.select(key, "html").mapInArrow(per_batch, f"{key} {pages.schema[key].dataType.simpleString()}, text string")


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    pages = read_corpus(spark, base_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return with_main_text(pages, "page").select("page.page_id", "page.url", "text",
                                                F.length("text").cast("long").alias("n_chars"))
