"""Main text of web pages by wrappers: one pattern per site that says which text is page content and which is template.

A page is a stream of tags and text. Streams of one site are aligned one after another:
what some pages lack becomes optional, what comes again becomes a repeated group, and text
becomes a slot that is either the same on all pages or varies. The result is a regular
expression without alternatives. Sites infer theirs from all their pages, in parts that merge.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.llm.storage import written

#: Comments, elements whose content is not markup, tags with their attributes, declarations and broken tags.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>|<[!?/a-z][^<>]*+>""",
                     re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")

# Elements that begin a new block of text; all others run on inside one.
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav noscript ol optgroup option p pre section select
    summary table tbody td template tfoot th thead tr ul""".split())
# What a start tag ends when it is left open, up to the element that holds both.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
# Elements that hold an article, and those that never belong to one.
ARTICLES = frozenset({"article", "main"})
APART = frozenset("aside button dialog footer form head iframe menu nav noscript select template".split())
# Words in a class, id or role that mark menus, adverts, notices, forms, comments and the like.
APART_WORDS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer form login menu modal nav navbar navigation newsletter notice notices pager pagination popup
    promo promotion recommended related replies search share sharing sidebar signup social sponsor sponsored subscribe subscription
    toolbar widget adsbygoogle commentlist leftnav mainmenu mainnav rightnav sidenav submenu topnav""".split())
# Parts of a class that say what surrounds an element or what it allows, not what it is.
ABOUT_OTHERS = re.compile(r"(has|with|without|no)-.*|.*-(open|closed|enabled)")
# The head of a page is no text, that of an article is.
HEADERS = frozenset({"header", "masthead"})

TEXT = "#text"
#: Elements nested deeper count as held by the last one above, as in browsers.
MAX_DEPTH = 500


@dataclass
class Element:
    """An open element: its tag, its path of names from the root, and where it stands."""

    tag: str
    path: str
    apart: bool
    article: bool
    children: list[str]


@dataclass
class Block:
    path: str
    text: str
    linked: int
    apart: bool
    article: bool


def _named(tag: str, attributes: str, parent: Element) -> Element:
    name, words = tag, set()
    if "=" in attributes:
        for kind, value in _NAMES.findall(attributes):
            value = value.strip("\"'")
            words |= {w.lower() for part in value.split() if not ABOUT_OTHERS.fullmatch(part) for w in _WORDS.findall(part)}
            if kind.lower() != "role":
                name += "".join(f".{part}" for part in re.sub(r"[\d/]+", "", value).split())
    apart = tag in APART or not parent.article and (tag in HEADERS or bool(words & HEADERS))
    apart = apart or tag not in ("html", "body") and bool(words & APART_WORDS)
    return Element(tag, f"{parent.path}/{name}", parent.apart or apart, parent.article or tag in ARTICLES, [])


def read_page(html: str) -> tuple[list[Block], list[Element]]:
    """Blocks of text in page order, and all elements with the names of their children."""
    root = Element("", "", False, False, [])
    stack, elements, blocks = [root], [root], []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            top = stack[-1]
            blocks.append(Block(f"{top.path}/{TEXT}", text, min(linked, len(text)), top.apart, top.article))
            top.children.append(TEXT)
        parts.clear()
        linked = 0

    for found in _MARKUP.finditer(html):
        if found.start() > at:
            part = html[at: found.start()]
            part = unescape(part) if "&" in part else part
            parts.append(part)
            linked += len(part) * in_link
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            in_link = not found[2] if tag == "a" else in_link
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth:
                del stack[depth:]
            continue
        if stack[-1].tag == "p":
            stack.pop()
        ended, within = ENDS.get(tag, ((), ()))
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in within or not ended:
                break
            if stack[i].tag in ended:
                del stack[i:]
                break
        element = _named(tag, found[4], stack[-1])
        stack[-1].children.append(element.path.rpartition("/")[2])
        if tag != "hr" and len(stack) < MAX_DEPTH:
            stack.append(element)
            elements.append(element)
    parts.append(unescape(html[at:]))
    close_block()
    return blocks, elements


@dataclass
class Wrapper:
    """The pattern of a site, by path of names.

    ``inside`` lists what each element holds, each name once: [name, optional, repeated,
    in one repeated group with the name before]. ``slots`` describes each text: [pages with
    it, digest if it is the same on all, characters, characters in links].
    """

    inside: dict[str, list[list]] = field(default_factory=dict)
    slots: dict[str, list] = field(default_factory=dict)

    def add_page(self, html: str) -> None:
        blocks, elements = read_page(html)
        for element in elements:
            self._align(element.path, [[name, False, False, False] for name in element.children])
        page: dict[str, list] = {}
        for block in blocks:
            digest = None if block.path in page else blake2b(block.text.encode("utf-8", "replace"), digest_size=8).hexdigest()
            _, _, chars, linked = page.get(block.path, (1, None, 0, 0))
            page[block.path] = [1, digest, chars + len(block.text), linked + block.linked]
        self._add_slots(page)

    def merge(self, other: Wrapper) -> None:
        for path, names in other.inside.items():
            self._align(path, names)
        self._add_slots(other.slots)

    def _add_slots(self, slots: dict[str, list]) -> None:
        for path, (pages, digest, chars, linked) in slots.items():
            old = self.slots.get(path)
            self.slots[path] = [pages, digest, chars, linked] if old is None else [
                old[0] + pages, digest if digest == old[1] else None, old[2] + chars, old[3] + linked]

    def _align(self, path: str, names: list[list]) -> None:
        """Walk ``names`` along what is known of this element, and widen the pattern where they differ."""
        fresh = path not in self.inside
        known = self.inside.setdefault(path, [])
        place = {item[0]: i for i, item in enumerate(known)}
        at, met = -1, set()
        for name, optional, repeated, tied in names:
            before, at = at, place.get(name, -1)
            if at < 0:  # not known: pages may lack it
                at = before + 1
                inner = at < len(known) and known[at][3]
                known.insert(at, [name, not fresh or optional, repeated, inner])
                place = {item[0]: i for i, item in enumerate(known)}
            known[at][1] |= optional
            known[at][2] |= repeated
            if at <= before or tied:  # back to an earlier name: all from there on is a group that repeats
                first, last = min(at, before), max(at, before)
                for i in range(first, last + 1):
                    known[i][2] = True
                    known[i][1] |= last > first
                    known[i][3] |= i > first
            met.add(name)
        for item in known:
            item[1] |= item[0] not in met

    def expression(self, path: str = "") -> str:
        """The pattern as text: ``?`` optional, ``+`` repeated, ``#`` text that varies, ``=`` text that does not."""
        groups: list[list[str]] = []
        for name, optional, repeated, tied in self.inside.get(path, []):
            at = f"{path}/{name}"
            inner = self.expression(at) if name != TEXT else "=" if self.slots[at][1] and self.slots[at][0] > 1 else "#"
            item = inner if name == TEXT else f"{name}({inner})"
            if tied:
                groups[-1][0] += f" {item}{'?' * optional}"
                groups[-1][1] = "+"
                continue
            groups.append([f"{item}{'?' * optional}", "+" if repeated else ""])
        return " ".join(f"({text}){mark}" if mark else text for text, mark in groups)

    def template_slots(self) -> list[str]:
        """Text that belongs to the site's template: lists of links, and short text that no page changes."""
        pages = max((slot[0] for slot in self.slots.values()), default=0)
        usual = sum(slot[2] for slot in self.slots.values()) / max(pages, 1)
        return sorted(path for path, (count, digest, chars, linked) in self.slots.items()
                      if 2 * linked > chars or digest and count > 1 and 2 * chars / count < usual)

    def to_json(self) -> str:
        return json.dumps([self.inside, self.slots])

    @staticmethod
    def from_json(text: str) -> Wrapper:
        return Wrapper(*json.loads(text))


def merged(parts: Iterable[str]) -> Wrapper:
    whole = Wrapper()
    for part in parts:
        whole.merge(Wrapper.from_json(part))
    return whole


def main_text(html: str, template: Iterable[str] = ()) -> str:
    """The article of a page, one line per block.

    Where a page marks its article, all text in it counts but for what is set apart.
    Elsewhere, the site's template goes too.
    """
    blocks = [block for block in read_page(html)[0] if not block.apart]
    inside = [block.text for block in blocks if block.article]
    template = set(template)
    return "\n".join(inside or [block.text for block in blocks if block.path not in template])


def site_of(url: Column) -> Column:
    """Host of an address, in lower case; null without one."""
    return F.nullif(F.regexp_extract(F.lower(url), "^[a-z][a-z0-9+.-]*://([^/?#]+)", 1), F.lit(""))


#: Sites whose wrappers a task holds before it hands them on.
SITES_HELD = 500
#: A site's parts are merged in up to this many groups first, so that no task merges all parts of a large site.
MERGE_GROUPS = 64


def infer_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The wrapper of each site, inferred from all its pages: ``site``, ``expression`` and ``template`` (paths of template text).

    Pages without a host or without html take no part.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for site, html in zip(batch.column("site").to_pylist(), batch.column("html")):
                if site not in held and len(held) == SITES_HELD:
                    yield parts(held)
                    held = {}
                held.setdefault(site, Wrapper()).add_page(html.as_py())
        yield parts(held)

    def parts(held: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([w.to_json() for w in held.values()], pa.string())],
                                          names=["site", "part"])

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"site": [key[0].as_py()], "part": [merged(table["part"].to_pylist()).to_json()]})

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        whole = merged(table["part"].to_pylist())
        return pa.table({"site": [key[0].as_py()], "expression": [whole.expression()],
                         "template": pa.array([whole.template_slots()], pa.list_(pa.string()))})

    rows = pages.select(site_of(F.col(f"`{url_column}`")).alias("site"), F.col(f"`{html_column}`").alias("html"))
    return (rows.where("site is not null and html is not null").mapInArrow(read, "site string, part string")
            .groupBy("site", F.pmod(F.xxhash64("part"), F.lit(MERGE_GROUPS)).alias("deal")).applyInArrow(combine, "site string, part string")
            .groupBy("site").applyInArrow(finish, "site string, expression string, template array<string>"))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page, from its whole html.

    Returns the id and url columns, ``text`` (blocks in page order, one per line, white space
    within a block as single spaces; empty if there is none) and ``n_chars``. Null html counts
    as empty. A page without a host is read without a wrapper. Repeated rows give repeated
    results, empty tables none; other columns are ignored.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", template.as_py() or ()) for html, template in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=["id", "url", "text", "n_chars"])

    kind = pages.schema[id_column].dataType.simpleString()
    url = F.col(f"`{url_column}`")
    # Written first: a small table of wrappers is then broadcast, and a join with a large one may split large sites.
    wrappers = written(infer_wrappers(pages, url_column, html_column).select("site", "template"), "wrappers")
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), url.alias("url"), F.col(f"`{html_column}`").alias("html"), site_of(url).alias("site"))
    return (rows.join(wrappers, "site", "left").mapInArrow(read, f"id {kind}, url string, text string, n_chars bigint")
            .withColumnsRenamed({"id": id_column, "url": url_column}))
