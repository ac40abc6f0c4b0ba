"""Main text of web pages by composite text density.

For every block of a page, characters per tag are computed and lowered where
much of the text lies in links.  The densities of a block's children are
summed, and the subtree with the largest sum is the core of the article.  All
of the article or main element around it belongs to the article, and parts
elsewhere that are at least as dense as the thinnest block on the way from the
core to the body.  Without such an element, all but lists of links belongs to it."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never part of an article.
OUTSIDE = set("aside button canvas datalist dialog footer form head iframe input map math menu nav noscript object "
              "option script select style svg template textarea title video audio".split())
#: Those of them that may stand within a paragraph without ending it.
WITHIN = OUTSIDE - set("aside dialog footer form head menu nav title".split())
#: Elements inside a line of text; all others start a block of their own.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q "
             "ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
#: Words in the class, id or role of an element that mark parts around an article, and words that leave their meaning as it is.
#: With others, as in related-work, the name is in doubt.
AROUND = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|masthead|menu|nav\w*|"
                    r"newsletter|notice|pagination|popup|promo\w*|related|respond|share|sharing|sidebar|siteheader|social|sponsor\w*|subscribe|toolbar|widget", re.I)
NEUTRAL = set("area articles bar block bottom box button buttons container form group header icons inner item items left links list main page panel "
              "post posts reader right section site slot stories top unit user wrap wrapper".split())
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSED_BY = {"p": set(), "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
SPACE = re.compile(r"\s+")


#: Elements that mark an article, the surest highest.
MARKS = {"article": 3, "main": 2, "h1": 1}


def surrounding(names: str) -> int:
    """Whether a class, id or role names a part around an article: 2 surely, 1 in doubt, 0 not."""
    found = 0
    for name in names.split():
        parts = PART.findall(name)
        if AROUND.fullmatch("".join(parts)):
            return 2
        others = [p for p in parts if not AROUND.fullmatch(p)]
        if len(others) < len(parts):
            found = max(found, 1 if any(p.lower() not in NEUTRAL for p in others) else 2)
    return found


class Block:
    """A block element: its parts in page order (texts and blocks), and counts of what it holds."""

    __slots__ = ("tag", "parent", "parts", "characters", "tags", "linked", "links", "density", "outside", "around", "beside", "within", "before", "holds", "plain")

    def __init__(self, tag: str, parent: Block | None, outside: bool, around: int = 0, before: int = 0):
        self.tag, self.parent, self.outside, self.around, self.before = tag, parent, outside, around, before
        own = MARKS.get(tag, 0)
        self.holds, self.plain = 0 if around else own, 0
        self.beside = outside or around == 2 or parent is not None and parent.beside
        self.within = max(own if own > 1 else 0, parent.within if parent else 0)
        self.parts: list[str | Block] = []
        self.characters = self.linked = self.links = 0
        self.tags, self.density = 1, 0.0


class Page(HTMLParser):
    """The block tree of a page; unclosed and stray tags are tolerated."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.block = Block("", None, False)
        self.link = self.marked = 0
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._leave_out_surroundings()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.block.parts.append(" ")
        if tag in INLINE or tag in VOID:
            self.block.tags += 1
            if tag == "a":
                self.block.links += 1
                self.link = 1
            return
        if tag not in WITHIN:
            self.link = 0
        if tag not in WITHIN and self.block.tag in CLOSED_BY.get(tag, set()) | {"p"}:
            self._leave()
        named = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role"))
        outside = self.block.outside or tag in OUTSIDE - {"form"} or tag == "header" and not self.block.within
        block = Block(tag, self.block, outside, 2 if tag == "form" else surrounding(named), self.marked)
        if not block.beside:
            self.marked = max(self.marked, block.holds)
        self.block.parts.append(block)
        self.block = block
        self.open[tag] += 1

    def _leave(self) -> None:
        self.open[self.block.tag] -= 1
        self.block = self.block.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = 0
        if tag in INLINE or not self.open[tag]:
            return
        self.link = 0
        while self.block.tag != tag:
            self._leave()
        self._leave()

    def _leave_out_surroundings(self) -> None:
        """Mark forms and blocks named as surroundings as outside, except those
        that hold the first article, main or h1 element or, on a page without
        article and main elements, most of the unlinked text.  Within an
        article, a name in doubt counts only if all text is in links.  Lists
        of nothing but links go too, unless an article element holds them."""
        inside = blocks(self.root)
        for block in reversed(inside):
            block.plain += sum(len(p.strip()) for p in block.parts if isinstance(p, str)) - block.linked
            if block.parent:
                block.parent.plain += block.plain
                block.parent.holds = max(block.parent.holds, block.holds)
        for block in inside:
            most = 2 * block.plain > self.root.plain
            if block.tag in ("ul", "ol") and self.root.holds > 1 and block.within < 3 and not block.plain:
                block.outside = True
            elif block.around == 1 and block.within and block.plain:
                continue
            elif block.around and (block.tag not in ("html", "body", "article", "main") or block.tag == "article" and block.parent.within == 3):
                block.outside = block.holds <= block.before and not (most and (block.holds or self.root.holds < 2))

    def handle_data(self, data: str) -> None:
        if not self.block.outside:
            self.block.parts.append(data)
            if self.link:
                self.block.linked += len(data.strip())


def blocks(top: Block) -> list[Block]:
    """The blocks below and at ``top`` that can be article text, parents first."""
    found = [top]
    for block in found:
        found += [p for p in block.parts if isinstance(p, Block) and not p.outside]
    return found


def article(html: str) -> str:
    """The article of a page, one line per block of text."""
    root = Page(html).root
    inside = blocks(root)
    for block in reversed(inside):
        block.characters = sum(p.characters if isinstance(p, Block) else len(p.strip()) for p in block.parts)
        for part in block.parts:
            if isinstance(part, Block) and not part.outside:
                block.tags, block.linked, block.links = block.tags + part.tags, block.linked + part.linked, block.links + part.links
    share = root.linked / max(1, root.characters)
    best, most = root, -1.0
    for block in inside:
        plain = max(1, block.characters - block.linked)
        base = math.log(block.characters / plain * block.linked + share * block.characters + math.e)
        ratio = block.characters / max(1, block.linked) * block.tags / max(1, block.links)
        block.density = block.characters / block.tags * max(0.0, math.log(max(ratio, 1.0)) / max(base, 1.0)) if block.characters else 0.0
    for block in inside:
        own = sum(len(p.strip()) for p in block.parts if isinstance(p, str))
        total = own + sum(p.density for p in block.parts if isinstance(p, Block))
        if total > most:
            best, most = block, total
    path, threshold, marked = {best}, best.density, best.tag in ("article", "main")
    while best.parent:
        best = best.parent
        if best.tag in ("article", "main") and not marked:
            path, marked = set(), True
        path.add(best)
        threshold = min(threshold, best.density or threshold)
    return "\n".join(lines(root, path, threshold, marked))


def lines(root: Block, path: set[Block], threshold: float, marked: bool) -> Iterator[str]:
    """Texts of the blocks in page order: all of the block that ends ``path``,
    and elsewhere what is dense enough or, if no element marks the article, what is not mostly links."""
    def chosen(block: Block) -> bool:
        if block in path:
            return not any(p in path for p in block.parts if isinstance(p, Block))
        return block.density >= threshold > 0 or not marked and 2 * block.linked < block.characters

    def own_text(block: Block) -> bool:
        inner = [p for p in block.parts if isinstance(p, Block) and not p.outside]
        return not marked and 2 * (block.linked - sum(p.linked for p in inner)) < block.characters - sum(p.characters for p in inner)

    text: list[str] = []
    opened = [(iter(root.parts), chosen(root), own_text(root))]
    while opened:
        parts, whole, own = opened[-1]
        part = next(parts, None)
        if isinstance(part, str):
            text += [part] * (whole or own)
            continue
        if part is not None and part.outside and part.tag in WITHIN:
            continue
        if line := SPACE.sub(" ", "".join(text)).strip():
            yield line
        text.clear()
        if part is None:
            opened.pop()
        elif not part.outside and (whole or part in path or chosen(part)):
            opened.append((iter(part.parts), whole or chosen(part), own_text(part)))


def with_article(pages: DataFrame) -> DataFrame:
    """page_id, url and text (the article) of every page.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line breaks.  A page without an article,
    and a null or empty page, has an empty text."""
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", F.col("html").cast("string").alias("html")).mapInArrow(run, f"{kinds}, text string")
