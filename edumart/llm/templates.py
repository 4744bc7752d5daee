"""Main text of web pages, by deducing each site's template.

Pages of one host are filled from a template, so its tags and fixed texts occur in
the same pages equally often.  Tokens (tags and texts between tags) with the same
occurrence vector over the host's pages form an equivalence class; classes that are
large enough and occur in enough pages are the template.  An element is known by the
elements around it and its rank among equal siblings, so the template is nested and
ordered.  What its elements enclose are slots.  A page's main text is what its slots
with the most running text hold besides the fixed texts; article elements are a hint
for choosing slots.
"""

from __future__ import annotations

import hashlib
import html as entities
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import prepare
from .url_filter import url_host

#: A class belongs to the template if it has this many tokens and occurs in this many of the host's pages (in all, if there are fewer).
CLASS_TOKENS, HOST_PAGES = 3, 5
#: A text of the template is fixed if it occurs in this share of the pages with text at its place.
PAGE_SHARE = 0.5
#: A slot without an article element is main text if it usually has this share of the text of the
#: page's largest slot, and less than half of it in links.
SLOT_SHARE = 0.1
#: Host templates up to this many are broadcast to the pages; beyond it both are shuffled by host.
BROADCAST_HOSTS = 50_000

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S)
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title", "svg", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_CONTAINERS = {"html", "head", "body", "article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "ul", "ol", "dl", "table",
               "figure", "blockquote", "details", "dialog", "menu", "fieldset", "button", "select", "center", "span"}
_ASIDE_ELEMENTS = {"head", "nav", "footer", "aside", "form", "dialog", "menu", "button", "select"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|advertising|sponsored|sponsor|promo|promotion|banner|cookies?|consent|notices?|alert|newsletter|subscribe|"
    r"sidebar|side|menu|navbar|navigation|nav|breadcrumbs?|footer|comments?|respond|disqus|share|sharing|social|related|popup|modal|widget|search|login)(?:$|[\s_-])",
    re.I,
)
# Inside an article only a name that is such a word as a whole says so: "related", but not "related-work".
_ASIDE_WORDS = re.compile(_ASIDE_NAMES.pattern.replace(r"[\s_-]", r"\s"), re.I)
_HEADING = re.compile("h[1-6]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _number(*parts: object) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


#: For tags and places, which come back on page after page.
_known_number = lru_cache(50_000)(_number)


class Element(NamedTuple):
    """An open element.  ``place`` tells it from its siblings, ``area`` is the same for equal siblings."""

    name: str
    place: int
    area: int
    role: str
    outer: Element | None
    children: Counter


@lru_cache(10_000)
def _role(outer: str, name: str, names: str) -> str:
    """``article``, ``aside`` or ``open``: what an element and those around it say about a text."""
    if outer == "aside" or name in _ASIDE_ELEMENTS or (name == "header" and outer != "article"):
        return "aside"
    if names and name not in ("html", "body", "article", "main") and (_ASIDE_WORDS if outer == "article" else _ASIDE_NAMES).search(names):
        return "aside"
    return "article" if name in ("article", "main") or re.search(r"(?:^|\s)main(?:$|\s)", names) else outer


def _names(text: str) -> list[str]:
    return sorted(name for m in _NAMES.finditer(text) for name in (m[1] or m[2] or m[3] or "").split())


def page_tokens(html: str, names: set[str]) -> Iterator[tuple[str, str | int, Element, bool]]:
    """(kind, token, element, in_link) of every tag and text; ``element`` is the one around it.

    Kinds are ``tag`` (inside a line), ``break`` (a tag that ends a block), ``heading`` (one that begins a heading) and ``text``.  Tags are numbers, and
    one that opens an element is the element's place.  Of classes, ids and roles, only ``names`` tell tags apart.  The
    content of scripts, styles and the like is left out.  Elements that are never closed end with the element around
    them, and a page that breaks off ends there.
    """
    element = Element("", 0, 0, "open", None, Counter())
    links, at = 0, 0
    while at < len(html):
        found = _TAG.search(html, at)
        if text := html[at : found.start() if found else len(html)]:
            yield "text", text, element, links > 0
        if not found:
            return
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        kind = "tag" if name in _INLINE else "heading" if _HEADING.fullmatch(name) and not found[1] else "break"
        own = _names(found[3]) if found[3] else []
        label = " ".join([found[1] + name, *(n for n in own if n in names)])
        if found[1] or name not in _CONTAINERS:
            yield kind, _known_number(element.place, label), element, links > 0
        if found[1]:
            links -= name == "a" and links > 0
            closed = element
            while closed.outer and closed.name != name:
                closed = closed.outer
            element = closed.outer or element
        elif name in _RAW and not found[0].endswith("/>"):
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            links = 1
        elif name in _CONTAINERS:
            element.children[label] += 1
            place = _known_number(element.place, label, element.children[label])
            yield kind, place, element, links > 0
            role = _role(element.role, name, " ".join(own))
            element = Element(name, place, _known_number(element.area, label), role, element, Counter())


def page_blocks(html: str, names: set[str]) -> Iterator[tuple[str, str | int, Element, int]]:
    """(kind, token, element, link_chars): every ``tag``, and every block of ``text`` or ``heading`` outside of asides.

    A block is the text between tags that end a line, whatever tags lie inside it.
    """
    pieces: list[str] = []
    around, links, block = None, 0, "text"
    for kind, token, element, in_link in page_tokens(html, names):
        if kind == "text":
            if element.role != "aside":
                around = around if pieces else element
                pieces.append(token)
                links += len(token) * in_link
            continue
        if kind != "tag":
            if text := _squeeze("".join(pieces)):
                yield block, text, around, min(links, len(text))
            pieces, links, block = [], 0, "heading" if kind == "heading" else "text"
        yield "tag", token, element, 0
    if text := _squeeze("".join(pieces)):
        yield block, text, around, min(links, len(text))


def _squeeze(text: str) -> str:
    return " ".join(text.split())


def _name_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        times: Counter = Counter()
        for host, html in zip(batch.column("host").to_pylist(), pc.fill_null(batch.column("html"), ""), strict=True):
            times.update((host, name) for name in {None, *_names(html.as_py())})
        hosts, names = zip(*times, strict=True) if times else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(names, pa.string()), pa.array(times.values(), pa.int64())], names=["host", "name", "pages"]
        )


def site_names(pages: DataFrame) -> DataFrame:
    """(host, needed, names): the pages that a class must occur in, and the classes, ids and roles that do, for pages (host, html)."""
    counts = pages.mapInArrow(_name_batches, "host string, name string, pages long").groupBy("host", "name").agg(F.sum("pages").alias("pages")).checkpoint()
    hosts = counts.where("name IS NULL").select("host", F.least("pages", F.lit(HOST_PAGES)).alias("needed"))
    return hosts.join(counts, "host").where("pages >= needed").groupBy("host", "needed").agg(F.collect_list("name").alias("names"))


_TOKENS = ["pages", "vector", "low", "high", "size", "linked"]


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[tuple, list[int]] = {}
        known: dict[str, set[str]] = {}
        columns = (batch.column("host").to_pylist(), batch.column("page_id").to_pylist(), pc.fill_null(batch.column("html"), ""))
        for i, (host, page_id, html) in enumerate(zip(*columns, strict=True)):
            if host not in known:
                known[host] = set(batch.column("names")[i].as_py() or ())
            times: Counter = Counter()
            slots: dict[int, list[int]] = defaultdict(lambda: [0, 0])
            content = hashlib.blake2b(digest_size=8)
            for kind, token, element, link_chars in page_blocks(html.as_py(), known[host]):
                if kind == "tag":
                    times["tag", token, 0] += 1
                    continue
                times["text", _number(element.area, token), element.area] += 1
                times["area", element.area, 0] = 1
                slots[element.place][0] += len(token)
                slots[element.place][1] += link_chars
                content.update(token.encode("utf-8", "replace"))
            page = int.from_bytes(content.digest(), "little", signed=True)
            vectors = {n: _number(page_id, n) for n in set(times.values())}
            found = [(key, vectors[n], 0, 0) for key, n in times.items()]
            # Sizes are averaged as logarithms, so that one long page doesn't outweigh the others.
            found += [(("slot", place, 0), 0, round(1000 * math.log(n)), int(2 * links >= n)) for place, (n, links) in slots.items()]
            for key, vector, size, linked in found:
                entry = sums.setdefault((host, *key), [0, 0, page, page, 0, 0])
                entry[0] += 1
                entry[1] ^= vector
                entry[2], entry[3] = min(entry[2], page), max(entry[3], page)
                entry[4] += size
                entry[5] += linked
        keys, values = zip(*sums.items(), strict=True) if sums else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))]
            + [pa.array([v[i] for v in values], pa.int64()) for i in range(len(_TOKENS))],
            names=["host", "kind", "token", "area", *_TOKENS],
        )


def site_templates(pages: DataFrame, names: DataFrame) -> DataFrame:
    """(host, names, fixed, slots, sizes) of each host's template, for pages (page_id, host, html, names).

    ``fixed`` are its fixed texts and ``slots`` the places of its elements.  ``sizes`` are the characters that a slot
    usually has on a page with text in it: 0 if no page has any, and -1 if most have it in links.
    """
    tokens = (
        pages.mapInArrow(_token_batches, f"host string, kind string, token long, area long, {', '.join(f'{c} long' for c in _TOKENS)}")
        .groupBy("host", "kind", "token", "area")
        .agg(*(f(c).alias(c) for f, c in zip((F.sum, F.bit_xor, F.min, F.max, F.sum, F.sum), _TOKENS, strict=True)))
        .join(names.select("host", "needed"), "host")
        .where("pages >= needed")
        .checkpoint()
    )
    # One class for all tokens of a host that occur equally often in each of its pages.
    members = tokens.where("kind IN ('tag', 'text')")
    classes = members.groupBy("host", "vector", "pages").count().where(F.col("count") >= CLASS_TOKENS)
    template = members.join(classes, ["host", "vector", "pages"])
    areas = tokens.where("kind = 'area'").select("host", F.col("token").alias("area"), F.col("pages").alias("area_pages"))
    # A text that only copies of one page have is their content.
    fixed = (
        template.where((F.col("kind") == "text") & (F.col("low") < F.col("high")) & (F.col("pages") >= HOST_PAGES))
        .join(areas, ["host", "area"]).where(F.col("pages") >= PAGE_SHARE * F.col("area_pages"))
        .groupBy("host").agg(F.collect_list("token").alias("fixed"))
    )
    usual = F.when(2 * F.col("linked") > F.col("pages"), -1).otherwise(F.round(F.exp(F.col("size") / F.col("pages") / 1000)).cast("long"))
    sizes = tokens.where("kind = 'slot'").select("host", "token", usual.alias("usual"))
    slots = (
        template.where("kind = 'tag'").select("host", "token").join(sizes, ["host", "token"], "left")
        .groupBy("host").agg(F.collect_list(F.struct("token", F.coalesce("usual", F.lit(0)).alias("usual"))).alias("slots"))
        .select("host", F.col("slots.token").alias("slots"), F.col("slots.usual").alias("sizes"))
    )
    return names.select("host", "names").join(fixed, "host", "left").join(slots, "host", "left").select("host", "names", "fixed", "slots", "sizes")


def _main_blocks(blocks: list[tuple[str, Element, int]], sizes: dict[int, int]) -> list[str]:
    """The texts in a page's main slots: the large ones, and those inside of them."""
    own: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    around = []
    for text, element, links in blocks:
        places = []
        while element.outer:
            if element.place in sizes:
                places.append(element.place)
            element = element.outer
        around.append([*places, 0])
        own[around[-1][0]][0] += len(text)
        own[around[-1][0]][1] += links
    usual = {slot: sizes.get(slot) or (-1 if 2 * links >= n else n) for slot, (n, links) in own.items()}
    least = SLOT_SHARE * max(usual.values(), default=0)
    large = {slot for slot, n in usual.items() if n > 0 and max(n, own[slot][0]) >= least}
    return [text for (text, _, _), slots in zip(blocks, around, strict=True) if usual[slots[0]] > 0 and not large.isdisjoint(slots)]


def main_text(html: str, names: set[str], fixed: set[int], sizes: dict[int, int]) -> str:
    """The text in a page's main slots without the site's fixed texts, block by block.

    A heading that many pages share stays where its element also holds text of the page's own.
    If article elements hold any such text, their slots are the main ones.  Otherwise the usual sizes of the slots decide.
    """
    found = [
        (kind, token, element, links, bool(fixed) and _number(element.area, token) in fixed)
        for kind, token, element, links in page_blocks(html, names) if kind != "tag"
    ]
    own = {element.place for kind, _, element, _, shared in found if kind == "text" and not shared}
    blocks = [(token, element, links) for kind, token, element, links, shared in found if not shared or (kind == "heading" and element.place in own)]
    article = _squeeze(entities.unescape(" ".join(text for text, element, _ in blocks if element.role == "article")))
    return article or _squeeze(entities.unescape(" ".join(_main_blocks(blocks, sizes))))


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, tuple[set[str], set[int], dict[int, int]]] = {}
        texts = []
        for i, (host, html) in enumerate(zip(batch.column("host").to_pylist(), pc.fill_null(batch.column("html"), ""), strict=True)):
            if host not in known:
                names, fixed, slots, sizes = (batch.column(c)[i].as_py() or () for c in ("names", "fixed", "slots", "sizes"))
                known[host] = set(names), set(fixed), dict(zip(slots, sizes, strict=True))
            texts.append(main_text(html.as_py(), *known[host]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def _by_host(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    few = hosts.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    return pages.join(F.broadcast(hosts) if few else hosts, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page (page_id, url, html).

    Character references are decoded, white space becomes single spaces, and blocks follow
    each other in page order.  A NULL or empty page has an empty text.  Pages without a URL count as one host.
    """
    prepare(pages.sparkSession)
    pages = pages.select("page_id", "url", F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"), F.col("html").cast("string").alias("html"))
    names = site_names(pages.select("host", "html")).checkpoint()
    templates = site_templates(_by_host(pages.select("page_id", "host", "html"), names.select("host", "names")), names).checkpoint()
    return _by_host(pages, templates).mapInArrow(_text_batches, "page_id long, url string, text string, n_chars long")
