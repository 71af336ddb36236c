"""Main text of web pages, found with wrappers inferred per host.

A wrapper describes the pages of a host as a union-free expression: elements in order, some
optional, some repeated, with texts that are either the same everywhere or slots. It grows page
by page: element streams are aligned level by level, neighbours of one kind fold into a
repeated group, elements that only one side has become optional, and texts that differ become
slots. The wrapper tells where the articles stand, and which texts inside them stand on every page
of the host, such as notices: these are left out.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlint.sources.intermediate import stored
from ledgerlint.sources.catalog import read_table

# Elements that break a line; all others are part of the text around them.
BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
    "caption blockquote pre hr address figure figcaption header footer nav aside form fieldset details summary dialog".split()
)
# Elements whose content is never text of the page.
UNSEEN = "script style noscript template svg annotation iframe object textarea select button title"
# Elements and names of elements (class, id or role) that surround an article but don't belong to it.
OUTSIDE = frozenset("nav footer aside form dialog head".split())
OUTSIDE_NAMES = re.compile(
    r"(?<![a-z])(ad|ads|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe"
    r"|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|contentinfo|comments?|disqus|replies"
    r"|share|social|related|recommended|(?<!-)widget|login|search|toolbar|pagination|pager)(?![a-z])"
)
# Names that state a fact about the element rather than what it is: "has-sidebar", "comments-open".
STATES = re.compile(r"(has|is|no|not|with|without)-.*|.*-(open|opened|closed|enabled|disabled|on|off|allowed)")
# Opening one of these ends an open element of the same group.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_LISTS = frozenset("ul ol dl table".split())
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*+(?<=/)>|<(?P<unseen>" + UNSEEN.replace(" ", "|") + r")(?=[\s/>])[^>]*+>.*?(?:</(?P=unseen)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)(?:>|\Z)|<[/!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
MOST_KINDS = 64
# Elements nested deeper than this become part of the one around them.
MOST_NESTED = 150
# A text counts as the host's own if at least so many pages hold it, and all of them do.
FIXED_PAGES = 10


@dataclass
class Element:
    """An element of a page: what it is, and its texts and elements in order."""

    kind: str
    outside: bool
    parts: list[str | Element] = field(default_factory=list)


def is_outside(name: str, names: str, rest: str, inside: bool) -> bool:
    """Whether an element surrounds the article; ``inside`` tells that it stands within an article or ``main``."""
    if name in OUTSIDE or (name == "header" and not inside) or _HIDDEN.search(rest):
        return True
    if name in ("html", "body", "main"):
        return False
    for word in names.replace("_", "-").split():
        found = None if STATES.fullmatch(word) else OUTSIDE_NAMES.search(word)
        # An article's own header holds its headline, and an article is only what its whole name says.
        if found and not (inside and found[0] == "header") and (name != "article" or found[0] == word):
            return True
    return False


def parse(page: str) -> Element:
    """The page's block elements as a tree. End tags that are missing or extra do no harm."""
    root = Element("", False)
    open_elements, text, at, too_deep, left_out = [root], [], 0, 0, 0

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        if joined and not left_out:
            open_elements[-1].parts.append(joined)
        text.clear()

    def close(names: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        for k in range(len(open_elements) - 1, 0, -1):
            name = open_elements[k].kind.split(".")[0]
            if name in names:
                del open_elements[k:]
                return
            if name in within:
                return

    for found in _MARKUP.finditer(page):
        text.append(page[at : found.start()])
        at = found.end()
        name = (found["name"] or "").lower()
        if name == "br":
            text.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        if found["end"]:
            if too_deep:
                too_deep -= 1
                left_out = left_out if too_deep >= left_out else 0
            else:
                close({name})
            continue
        rest = found["rest"] or ""
        names = " ".join(sorted(v.lower() for _, *values in _NAMES.findall(rest) for v in values if v)) if "=" in rest else ""
        if len(open_elements) > MOST_NESTED:
            if name != "hr":
                too_deep += 1
                if not left_out and is_outside(name, names, rest, True):
                    left_out = too_deep
            continue
        close(_CLOSES.get(name, set()) | {"p"}, _LISTS | {"article", "div", "section", "td", "th", "li"} - _CLOSES.get(name, set()))
        inside = any(e.kind.split(".")[0] in ("article", "main") for e in open_elements)
        outside = is_outside(name, names, rest, inside)
        child = Element(f"{name}.{re.sub(r'[0-9]+', '', names)}" if names else name, outside)
        open_elements[-1].parts.append(child)
        if name != "hr":
            open_elements.append(child)
    text.append(page[at:])
    flush()
    return root


# A wrapper node: [kind, pages it stands for, a digest of its own text or null for a slot, characters in
# slots, whether it repeats, whether it is optional, nodes inside].
KIND, PAGES, TEXT, CHARS, REPEATED, OPTIONAL, INSIDE = range(7)


def _digest(texts: list[str]) -> str:
    return hashlib.blake2b("\n".join(texts).encode(errors="surrogatepass"), digest_size=12).hexdigest() if texts else ""


def wrapper_of(element: Element) -> list:
    """The wrapper that fits one element; what lies outside articles is left out."""
    texts = [p for p in element.parts if isinstance(p, str)]
    inside: list[list] = []
    for child in element.parts:
        if isinstance(child, str) or child.outside:
            continue
        node = wrapper_of(child)
        if inside and inside[-1][KIND] == node[KIND]:
            inside[-1] = _merged(inside[-1], node, 1)
            inside[-1][REPEATED] = True
        else:
            inside.append(node)
    return [element.kind, 1, _digest(texts), sum(map(len, texts)), False, False, _few_kinds(inside)]


def _few_kinds(nodes: list[list]) -> list[list]:
    """Long series of alternating elements become one repeated node per kind."""
    if len(nodes) <= MOST_KINDS:
        return nodes
    kinds: dict[str, list] = {}
    for node in nodes:
        same = kinds.get(node[KIND])
        kinds[node[KIND]] = _merged(same, node, same[PAGES]) if same else node
        kinds[node[KIND]][REPEATED] = kinds[node[KIND]][REPEATED] or same is not None
    return list(kinds.values())


def _merged(a: list, b: list, pages: int) -> list:
    same = a[TEXT] is not None and a[TEXT] == b[TEXT]
    if [node[KIND] for node in a[INSIDE]] == [node[KIND] for node in b[INSIDE]]:
        inside = [_merged(x, y, x[PAGES] + y[PAGES]) for x, y in zip(a[INSIDE], b[INSIDE], strict=True)]
    else:
        inside = align(a[INSIDE], b[INSIDE])
    return [a[KIND], pages, a[TEXT] if same else None, a[CHARS] + b[CHARS], a[REPEATED] or b[REPEATED], a[OPTIONAL] or b[OPTIONAL], inside]


def align(first: list[list], second: list[list]) -> list[list]:
    """One series of nodes that fits both: common elements in order, the others optional."""
    n, m = len(first), len(second)
    common = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            equal = first[i][KIND] == second[j][KIND]
            common[i][j] = common[i + 1][j + 1] + 1 if equal else max(common[i + 1][j], common[i][j + 1])
    out, i, j = [], 0, 0
    while i < n or j < m:
        if i < n and j < m and first[i][KIND] == second[j][KIND]:
            out.append(_merged(first[i], second[j], first[i][PAGES] + second[j][PAGES]))
            i, j = i + 1, j + 1
        else:
            take_first = j == m or (i < n and common[i + 1][j] >= common[i][j + 1])
            node = list(first[i] if take_first else second[j])
            node[OPTIONAL] = True
            out.append(node)
            i, j = i + take_first, j + (not take_first)
    return _few_kinds(out)


def _slot_chars(node: list, fixed_too: bool) -> int:
    own = node[CHARS] if fixed_too or node[TEXT] is None or node[PAGES] == 1 else 0
    return own + sum(_slot_chars(child, fixed_too) for child in node[INSIDE])


def _holds(node: list, name: str) -> bool:
    own = node[KIND].split(".")[0] == name
    return (own and _slot_chars(node, True) > 0) or any(_holds(child, name) for child in node[INSIDE])


def article_path(wrapper: list) -> list[str]:
    """Where the articles stand: the kinds of elements that lead there from the root.

    ``main`` and ``article`` elements are taken at their word, and then the path is this name alone.
    Otherwise it goes down for as long as one element holds all the text in slots, so that no
    headline or intro is left beside it.
    """
    for name in ("main", "article"):
        if _holds(wrapper, name):
            return [name]
    fixed_too = not _slot_chars(wrapper, False)  # copies of one page have no slots
    path, node = [wrapper[KIND]], wrapper
    while True:
        best = max(node[INSIDE], key=lambda child: _slot_chars(child, fixed_too), default=None)
        if not best or best[REPEATED] or _slot_chars(best, fixed_too) < _slot_chars(node, fixed_too):
            return path
        path.append(best[KIND])
        node = best


def fixed_texts(wrapper: list) -> list[str]:
    """Digests of the texts that every page of the host holds in the same place, headings aside.

    Where they outweigh the texts in slots, the pages are copies of each other and nothing is fixed.
    """
    if wrapper[PAGES] < FIXED_PAGES:
        return []
    found, chars = set(), 0
    waiting = [wrapper]
    while waiting:
        node = waiting.pop()
        if node[REPEATED]:
            continue
        if node[TEXT] and node[PAGES] == wrapper[PAGES] and not node[OPTIONAL] and not re.match("h[1-6]", node[KIND]):
            found.add(node[TEXT])
            chars += node[CHARS]
        waiting += node[INSIDE]
    return sorted(found) if chars < _slot_chars(wrapper, False) else []


def _texts(element: Element, fixed: frozenset[str] = frozenset()) -> Iterator[str]:
    own = not fixed or _digest([p for p in element.parts if isinstance(p, str)]) not in fixed
    for part in element.parts:
        if isinstance(part, str):
            if own:
                yield part
        elif not part.outside:
            yield from _texts(part, fixed)


def _reached(element: Element, path: list[str]) -> Iterator[Element]:
    if len(path) == 1 and (not path[0] or element.kind == path[0] or element.kind.split(".")[0] == path[0]):
        yield element
        return
    for part in element.parts:
        if isinstance(part, Element) and not part.outside and (len(path) == 1 or part.kind == path[1]):
            yield from _reached(part, path[1:] if len(path) > 1 else path)


def main_text(page: str, path: list[str] | None = None, fixed: frozenset[str] = frozenset()) -> str:
    """The article's blocks, one per line, from where ``path`` leads or else where this page's own wrapper says."""
    root = parse(page)
    text = "\n".join(t for e in _reached(root, path) for t in _texts(e, fixed)) if path else ""
    return text or "\n".join(t for e in _reached(root, article_path(wrapper_of(root))) for t in _texts(e, fixed))


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper per host from all pages of it that a task meets."""
    wrappers: dict[str, list] = {}

    def flush() -> pa.RecordBatch:
        rows = pa.record_batch([pa.array(list(wrappers)), pa.array([json.dumps(w) for w in wrappers.values()])], ["host", "wrapper"])
        wrappers.clear()
        return rows

    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            new = wrapper_of(parse(page.as_py()))
            old = wrappers.get(host.as_py())
            wrappers[host.as_py()] = _merged(old, new, old[PAGES] + 1) if old else new
        if len(wrappers) > 5000:
            yield flush()
    if wrappers:
        yield flush()


def _combine(rows: pa.Table) -> pa.Table:
    wrapper = None
    for text in sorted(rows["wrapper"].to_pylist()):
        new = json.loads(text)
        wrapper = _merged(wrapper, new, wrapper[PAGES] + new[PAGES]) if wrapper else new
    found = (pa.array([v], pa.list_(pa.string())) for v in (article_path(wrapper), fixed_texts(wrapper)))
    return pa.table([rows["host"][:1], *found], ["host", "path", "fixed"])


def host_of(url: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _extract(pages: pa.Array, paths: pa.Array, fixed: pa.Array) -> pa.Array:
    rows = zip(pages, paths, fixed, strict=True)
    return pa.array([main_text(p.as_py() or "", w.as_py(), frozenset(f.as_py() or ())) for p, w, f in rows], pa.string())


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add ``text``, the article of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds in page order. Texts that all pages of a host with at least ``FIXED_PAGES``
    hold in the same place are left out. Null and empty pages, and pages without an article, get an
    empty text. Pages without a host in their address are read by their own wrapper alone. Repeated
    rows are all returned; other columns pass through, and an input column ``text`` is replaced.
    """
    hosted = pages.select(host_of(F.col(url)).alias("host"), F.col(page).alias("html")).where("host is not null and html <> ''")
    partial = stored(hosted.mapInArrow(_infer, "host string, wrapper string"), "wrappers")
    paths = stored(partial.groupBy("host").applyInArrow(_combine, "host string, path array<string>, fixed array<string>"), "article_paths")
    joined = pages.drop("text").withColumn("__host", host_of(F.col(url))).join(paths.toDF("__of", "__path", "__fixed"), F.col("__host") == F.col("__of"), "left")
    return joined.withColumn("text", F.arrow_udf(_extract, "string")(page, "__path", "__fixed")).drop("__host", "__of", "__path", "__fixed")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
