"""Main text of web pages, through wrappers inferred from the pages of each host.

A page becomes a tree of its block elements. Trees of one host are aligned one by
one into a wrapper, a regular expression without unions: siblings that follow one
another alike fold into a repeated group, elements that only some pages have turn
optional, and texts that differ between pages turn into slots. Tasks align their
own pages first and then the few wrappers of each host, so every page counts and
no task gathers a host.

The article of a page stands in its article or main element, if that has text, and
else in what the wrapper does not know as the same on all pages of the host. Menus, page headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
are known by element, role and the words of their class and id; texts that are the
same on all pages of a host belong to its frame where no article is marked.

Rules for odd input: a null or empty page has an empty text; a null url is a host
of its own; unclosed, stray and cut-off tags are tolerated; other columns pass
through, and columns named like the results are replaced.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.url_rules import url_host
from eventlens.session import run_folder

HOSTS_AT_ONCE = 2000
FRAME_PAGES = 3
FRAME_SHARE = 0.9

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements inside a line of text; they end no block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that end an open paragraph, and elements that end an open one of the same kind.
ENDS_P = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
SELF_ENDING = set("li dt dd tr td th option".split())
FRAME_ELEMENTS = set("nav footer aside form button select menu dialog head".split())
FRAME_WORDS = set(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer form login menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion recommended related replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_WORDS = {"header", "masthead"}
ARTICLE_ELEMENTS = {"article", "main"}


def _key(tag: str, attributes: str) -> str:
    marks = " ".join(x for m in MARK.findall(attributes) for x in m if x) if "=" in attributes else ""
    marks = re.sub(r"[^a-z]+", ".", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower()).strip(".")
    return f"{tag}.{marks}" if marks else tag


def texts(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Path of block elements and raw text of each piece, in order; an empty text marks the edge of a block."""
    path: tuple[str, ...] = ()
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield path, page[at : token.start()]
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if token[2]:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            if depth is not None:
                path = open_tags[depth][1]
                del open_tags[depth:]
            if tag not in INLINE:
                yield path, ""
            continue
        key = _key(tag, token[4])
        if tag in INLINE and key == tag:
            continue
        if tag not in INLINE:
            ended = "p" if tag in ENDS_P else tag if tag in SELF_ENDING else None
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == ended), None) if ended else None
            if depth is not None and not any(t in ("ul", "ol", "table", "dl") for t, _ in open_tags[depth + 1 :]):
                path = open_tags[depth][1]
                del open_tags[depth:]
            yield path, ""
        if tag not in EMPTY:
            open_tags.append((tag, path))
            path = (*path, key)
    if at < len(page):
        yield path, page[at:]


# A wrapper node: key, hash of the fixed text (None: a slot, "": no text), repeated, optional, children, pages that have it.
Node = list


def page_tree(page: str) -> Node:
    """The elements of a page that hold text, folded, with a hash of each block's whole text."""
    root: Node = ["", "", False, False, [], 1]
    stack: list[tuple[str, Node]] = [("", root)]
    blocks: dict[int, tuple[Node, list[str]]] = {}
    for path, text in texts(page):
        common = 0
        while common < len(path) and common + 1 < len(stack) and stack[common + 1][0] == path[common]:
            common += 1
        del stack[common + 1 :]
        if text.strip():
            for key in path[common:]:
                node: Node = [key, "", False, False, [], 1]
                stack[-1][1][4].append(node)
                stack.append((key, node))
            blocks.setdefault(id(stack[-1][1]), (stack[-1][1], []))[1].append(text)
    for node, parts in blocks.values():
        node[1] = hashlib.blake2b(" ".join(" ".join(parts).split()).encode(errors="replace"), digest_size=8).hexdigest()
    root[5] = int(bool(root[1] or root[4]))
    return _folded(root)


def _folded(node: Node) -> Node:
    node[4] = fold([_folded(c) for c in node[4]])
    return node


def fold(children: list[Node]) -> list[Node]:
    """Runs of up to three siblings that come again at once become one repeated run."""
    for size in (1, 2, 3):
        at = 0
        while at + 2 * size <= len(children):
            one, two = children[at : at + size], children[at + size : at + 2 * size]
            if [c[0] for c in one] == [c[0] for c in two]:
                children[at : at + 2 * size] = [align(a, b, repeated=True) for a, b in zip(one, two, strict=True)]
            else:
                at += 1
    return children


def align(a: Node, b: Node, repeated: bool = False) -> Node:
    """The wrapper of two nodes with the same key, of other pages or, if ``repeated``, of the same ones."""
    ours, theirs = a[4], b[4]
    if [c[0] for c in ours] == [c[0] for c in theirs]:
        children = [align(x, y, repeated) for x, y in zip(ours, theirs, strict=True)]
    else:
        children = []
        for kind, i, j, k, n in SequenceMatcher(None, [c[0] for c in ours], [c[0] for c in theirs], autojunk=False).get_opcodes():
            if kind == "equal":
                children += [align(x, y, repeated) for x, y in zip(ours[i:j], theirs[k:n], strict=True)]
            else:
                children += [[*c[:3], True, *c[4:]] for c in (*ours[i:j], *theirs[k:n])]
        children = fold(children)
    pages = max(a[5], b[5]) if repeated else a[5] + b[5]
    return [a[0], a[1] if a[1] == b[1] else None, repeated or a[2] or b[2], a[3] or b[3], children, pages]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (JSON) and ``pages``, the number aligned, for ``pages`` (host, html)."""
    schema = "host string, wrapper string, pages long"

    def emit(found: dict[str, tuple[Node, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array(list(found), pa.string()),
                pa.array([json.dumps(w, ensure_ascii=False) for w, _ in found.values()], pa.string()),
                pa.array([n for _, n in found.values()], pa.int64()),
            ],
            ["host", "wrapper", "pages"],
        )

    def collect(batches: Iterator[pa.RecordBatch], parse) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[Node, int]] = {}
        for batch in batches:
            for host, tree, n in parse(batch):
                have = found.get(host)
                found[host] = (align(have[0], tree), have[1] + n) if have else (tree, n)
            if len(found) > HOSTS_AT_ONCE:
                last = {host: found.pop(host)}
                yield emit(found)
                found = last
        yield emit(found)

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parse(batch: pa.RecordBatch) -> Iterator[tuple[str, Node, int]]:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                yield host, page_tree(page.as_py() or ""), 1

        return collect(batches, parse)

    def of_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parse(batch: pa.RecordBatch) -> Iterator[tuple[str, Node, int]]:
            for host, wrapper, n in zip(*(batch.column(c).to_pylist() for c in ("host", "wrapper", "pages")), strict=True):
                yield host, json.loads(wrapper), n

        return collect(batches, parse)

    partial = pages.select("host", "html").mapInArrow(of_pages, schema)
    return partial.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(of_wrappers, schema)


class Wrapper:
    """Knows for each path of a host whether its text belongs to the frame of the pages."""

    def __init__(self, tree: Node | None):
        self._fixed: dict[tuple[str, ...], str | None] = {}
        self._seen: dict[tuple[str, ...], int] = {}
        if tree:
            self._walk(tree, ())
        self._pages = tree[5] if tree else 0

    def _walk(self, node: Node, path: tuple[str, ...]) -> None:
        path = (*path, node[0]) if node[0] else path
        self._fixed[path] = None if path in self._fixed and self._fixed[path] != node[1] else node[1]
        self._seen[path] = max(self._seen.get(path, 0), node[5])
        for child in node[4]:
            self._walk(child, path)

    def is_frame(self, path: tuple[str, ...]) -> bool:
        """Whether the text at ``path`` is the same on all, or nearly all, pages."""
        return self._pages >= FRAME_PAGES and bool(self._fixed.get(path)) and self._seen[path] >= FRAME_SHARE * self._pages


def _tag(key: str) -> str:
    return key.split(".", 1)[0]


def _in_article(path: tuple[str, ...]) -> bool:
    return any(_tag(k) in ARTICLE_ELEMENTS for k in path)


def _enclosing(lengths: dict[tuple[str, ...], int]) -> set[tuple[str, ...]]:
    """The elements around a page's first article and main element with text or, without these, around most of its text."""
    found: set[tuple[str, ...]] = set()
    outside = [p for p in lengths if not any(_tag(key) in FRAME_ELEMENTS and _tag(key) != "form" for key in p)]
    for element in ARTICLE_ELEMENTS:
        first = next((p[: k + 1] for p in outside for k, key in enumerate(p) if _tag(key) == element), ())
        found |= {first[:k] for k in range(1, len(first) + 1)}
    if not found:
        inside: Counter = Counter()
        for path, length in lengths.items():
            inside.update({path[:k]: length for k in range(1, len(path) + 1)})
        found = {path for path, length in inside.items() if 2 * length > sum(lengths.values())}
    return found


def _in_frame(path: tuple[str, ...], enclosing: set[tuple[str, ...]]) -> bool:
    """Whether an element on the path is part of the page's frame; a header inside an article is not.

    Classes of article elements and of those in ``enclosing`` tell of the page's layout, and a form there holds the page.
    """
    inside = False
    for k, key in enumerate(path, 1):
        tag, *words = key.split(".")
        if tag in ("html", "body"):
            continue
        inside = inside or tag in ARTICLE_ELEMENTS
        if tag in ARTICLE_ELEMENTS or path[:k] in enclosing:
            words = []
            if tag == "form":
                continue
        if tag in FRAME_ELEMENTS or not FRAME_WORDS.isdisjoint(words):
            return True
        if not inside and (tag == "header" or not HEADER_WORDS.isdisjoint(words)):
            return True
    return False


def main_text(page: str, wrapper: Wrapper) -> str:
    """The kept texts with character references decoded and one space for any white space and between blocks."""
    pieces = list(texts(page))
    lengths: dict[tuple[str, ...], int] = {}
    for path, text in pieces:
        if text.strip():
            lengths[path] = lengths.get(path, 0) + len(text)
    enclosing = _enclosing(lengths)
    body = {path for path in lengths if not _in_frame(path, enclosing)}
    kept = {path for path in body if _in_article(path)} or {path for path in body if not wrapper.is_frame(path)} or body
    parts = [" " if not text else html.unescape(text) for path, text in pieces if not text or path in kept]
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, ...) with ``text``, the main text, in place of ``html``."""
    rest = [c for c in pages.columns if c not in ("text", "html", "host", "wrapper", "pages")]
    pages = pages.select(*rest, "html", url_host(F.col("url")).alias("host"))
    folder = run_folder(pages.sparkSession, "page_wrappers")
    wrappers = infer_wrappers(pages)
    wrappers.write.parquet(folder)
    wrappers = pages.sparkSession.read.schema(wrappers.schema).parquet(folder)
    schema = T.StructType([*pages.select(*rest).schema.fields, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            found = []
            for host, tree, page in zip(*(batch.column(c) for c in ("host", "wrapper", "html")), strict=True):
                host = host.as_py()
                if host not in known:
                    if len(known) > HOSTS_AT_ONCE:
                        known.clear()
                    known[host] = Wrapper(json.loads(tree.as_py()) if tree.is_valid else None)
                found.append(main_text(page.as_py() or "", known[host]))
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), pa.array(found, pa.string())], schema.names)

    return pages.join(wrappers, "host", "left").select(*rest, "host", "wrapper", "html").mapInArrow(extract, schema)
