"""The main text of web pages, as the best contiguous run of their blocks.

Words score for a block and tags against it. A scan over the page's blocks then finds the
run with the highest sum. The weights come from pages that name their article themselves:
what stands under a tag or class is mostly inside the article, or mostly outside. On pages
without such a mark, these weights alone find the text.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a tag with its attributes, or a declaration. Unclosed comments run to the end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+>""", re.S
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is not markup, or is never shown as text.
RAW = set("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = set("template noscript svg select button datalist object canvas audio video dialog".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup td th time tt u var wbr".split()
)
#: An opening tag of these ends an open one of the same name.
CLOSES_ITSELF = set("p li dt dd tr td th option".split())
ARTICLE = {"article", "main"}
#: Tags and names of classes that mark other things than the main text until pages teach otherwise.
ASIDE_TAGS = set("nav aside footer header form menu".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related reply share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Below this share inside articles, what stands under a name is left out.
RARELY = 0.1


@dataclass
class PageWeights:
    """For each name, the words seen inside and outside of articles."""

    inside: Counter = field(default_factory=Counter)
    outside: Counter = field(default_factory=Counter)

    def share(self, name: str) -> float:
        if name in ASIDE_TAGS or name[1:] in ASIDE_NAMES and name[0] == ".":
            before = (0, 50)
        else:
            before = (1, 3) if name == "a" else (3, 1)
        inside = self.inside[name] + before[0]
        return inside / (inside + self.outside[name] + before[1])


@dataclass(slots=True)
class Element:
    tag: str
    names: tuple[str, ...]  # semantic names of this and the elements around it
    tags: frozenset[str]  # plain tags around a word
    article: bool
    unseen: bool


@dataclass(slots=True)
class Block:
    text: list[str]
    words: int = 0
    weight: float = 0.0
    cost: float = 0.0
    article: bool = False


def chunks(html: str):
    """The page's texts in order, each with its innermost element, and ``(tag, None)`` for
    every tag between them."""
    stack = [Element("", (), frozenset(), False, False)]
    opened: Counter = Counter()
    at = 0

    def close(tag: str) -> None:
        while opened[tag]:
            last = stack.pop()
            opened[last.tag] -= 1
            if last.tag == tag:
                break

    while at < len(html):
        found = MARKUP.search(html, at)
        if not found:
            yield html[at:], stack[-1]
            break
        if found.start() > at:
            yield html[at : found.start()], stack[-1]
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        yield tag, None
        if found[1]:
            close(tag)
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        if tag in CLOSES_ITSELF:
            close(tag)
        outer, names = stack[-1], []
        # The head of an article holds its title.
        if tag in ASIDE_TAGS and not (tag == "header" and outer.article):
            names.append(tag)
        if found[3] and tag not in ("html", "body", "main"):
            for value in ATTRIBUTE.findall(found[3]):
                names += ["." + word.lower() for word in NAME.findall(value)]
        stack.append(
            Element(
                tag,
                outer.names + tuple(names) if names else outer.names,
                outer.tags if tag in outer.tags or tag in ARTICLE or tag in ASIDE_TAGS else outer.tags | {tag},
                outer.article or tag in ARTICLE,
                outer.unseen or tag in UNSEEN or bool(found[3] and HIDDEN.search(found[3])),
            )
        )
        opened[tag] += 1


def learn(html: str) -> PageWeights | None:
    """Words under each name inside and outside of the page's article, if it marks one."""
    if len(re.findall(r"<article\b", html, re.I)) != 1:
        return None
    found, prior = PageWeights(), PageWeights()
    for text, element in chunks(html):
        words = len(text.split()) if element and not element.unseen else 0
        if words:
            side = found.inside if element.article else found.outside
            # Plain tags do not answer for words that a name already explains.
            explained = any(prior.share(name) < RARELY for name in element.names)
            for name in {*element.names, *(() if explained else element.tags)}:
                side[name] += words
    return found


def main_text(html: str, weights: PageWeights, by_name: bool = True) -> str:
    """The best run of blocks, joined by blank lines."""
    shares: dict[str, float] = {}

    def share(name: str) -> float:
        if name not in shares:
            shares[name] = weights.share(name)
        return shares[name]

    blocks, block, cost = [], Block([]), 0.0
    for text, element in chunks(html):
        if element is None:
            # Tags of other things than text keep runs apart; those of text hardly do.
            cost += 0.01 if text in INLINE or share(text) >= 0.5 else (1 - share(text)) / 2
            if text == "br" or text in ("td", "th"):
                block.text.append(" ")
            elif text not in INLINE:
                if block.words:
                    blocks.append(block)
                block = Block([])
            continue
        names = element.names if by_name else [n for n in element.names if n[0] != "."]
        if element.unseen or any(share(name) < RARELY for name in names):
            block.text.append(" ")
            continue
        text = unescape(text) if "&" in text else text
        words = len(text.split())
        if words and not block.words:
            block.cost, cost = cost, 0.0
        block.text.append(text)
        block.words += words
        block.article |= element.article
        block.weight += words * (1 if element.article else 2 * min(map(share, element.tags), default=0.75) - 1)
    if block.words:
        blocks.append(block)
    if not blocks:
        return main_text(html, weights, False) if by_name else ""
    marked = any(b.article for b in blocks)
    best, run, first, span = float("-inf"), float("-inf"), 0, (0, 1)
    for i, b in enumerate(blocks):
        weight = -b.words if marked and not b.article else b.weight
        run -= 0.01 if b.article and i and blocks[i - 1].article else b.cost
        if run <= 0:
            run, first = 0.0, i
        run += weight
        if run > best:
            best, span = run, (first, i + 1)
    return "\n\n".join(" ".join("".join(b.text).split()) for b in blocks[span[0] : span[1]])


def train_page_weights(pages: DataFrame, most: int = 5000) -> PageWeights:
    """Learn from a random sample of about ``most`` of the ``pages(page_id, html)`` with an
    article mark, which bounds what the driver receives. Without such pages the weights are
    those that hold before any page is seen."""
    marked = pages.select("page_id", "html").where(F.lower("html").contains("<article"))
    share = min(1.0, most / max(1, marked.count()))
    sample = marked.where(F.pmod(F.xxhash64("page_id", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches):
        total = PageWeights()
        for batch in batches:
            for html in batch.column(0):
                found = learn(html.as_py())
                if found:
                    total.inside += found.inside
                    total.outside += found.outside
        names = sorted({*total.inside, *total.outside})
        rows = [names, [total.inside[n] for n in names], [total.outside[n] for n in names]]
        yield pa.RecordBatch.from_arrays([pa.array(r, t) for r, t in zip(rows, (pa.string(), pa.int64(), pa.int64()))], ["name", "i", "o"])

    counts = sample.select("html").mapInArrow(run, "name string, i long, o long").groupBy("name").agg(F.sum("i"), F.sum("o"))
    rows = counts.collect()
    return PageWeights(Counter({r[0]: r[1] for r in rows}), Counter({r[0]: r[2] for r in rows}))


def extract_main_text(pages: DataFrame, weights: PageWeights) -> DataFrame:
    """``page_id, url, text, n_chars`` (code points) for each row of ``pages(page_id, url,
    html, ...)``. Blocks keep the page's order, with white space inside them made one space,
    and are joined by blank lines. Menus, page heads and feet, sidebars, notices, adverts,
    forms and comments are left out, also inside the article.

    Null and empty pages have an empty text; pages without markup are text as they are; of
    equally good runs the first counts; repeated rows are each read; long pages are read
    whole; other columns are ignored; an empty table gives an empty result."""
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        for batch in batches:
            text = pa.array([main_text(html.as_py() or "", shared.value) for html in batch.column(2)], pa.string())
            size = pa.compute.utf8_length(text).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text, size], ["page_id", "url", "text", "n_chars"])

    columns = pages.select("page_id", "url", "html")
    kinds = dict(columns.dtypes)
    return columns.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
