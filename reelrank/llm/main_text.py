"""Main text of web pages, from the container that the pages of a host agree on.

1. Each page's text blocks are credited to the containers around them.  A container is
   named by its generalised path: tags from the root down, with class names less digits.
   Menus, headers, footers, notices, adverts, forms and comments are left out by tag or
   class name.
2. The paths of all pages of a host are summed up in Spark.  The winner is the deepest
   path that holds nearly all of the text.
3. Every page is read again.  Its main text are the blocks within the article or main
   element around the host's path, or all blocks not left out if there is none.  A page with
   most of its text elsewhere uses its own best path.

An element is not left out for its class name if it holds the article itself.

Defined results for odd input: a null or empty page has an empty text; a null or
malformed address is a host of its own; unclosed tags, comments and references are read
as browsers do; repeated rows are each returned; a table without rows gives a result
without rows.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import cut_lineage

NEARLY_ALL = 0.9
BROADCAST_HOSTS = 500_000

# Elements that end a text block, those of them that can hold an article, and elements
# that never belong to one.
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
CONTAINERS = set("article body center div html main section table tbody td tr".split())
LEFT_OUT = set("aside button datalist dialog footer form head iframe menu nav noscript object select svg template".split())
RAW = set("script style textarea title xmp".split())
EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
# Parts of class names and ids that mark something other than the article.
NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|"
                   r"menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|"
                   r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)",
                     re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def blocks(page: str) -> list[tuple[str, str]]:
    """``(container path, text)`` of every text block outside of the parts left out, in page order."""
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, path, left out
    named: list[tuple[int, ...]] = []  # for each block the elements around it whose names mark noise
    marks: list[bool] = []  # for each such element, whether the page's main or first article is in it
    around: list[tuple[int, int]] = []  # those open now: depth in the stack, number
    seen = ""  # "article" or "main" once there was one
    text: list[str] = []
    at = 0

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            found.append((next((p for _, p, _ in reversed(stack) if p), ""), " ".join(words)))
            named.append(tuple(k for _, k in around))

    def close(depth: int) -> None:
        del stack[depth:]
        while around and around[-1][0] >= depth:
            around.pop()

    while m := _MARKUP.search(page, at):
        skipping = bool(stack) and stack[-1][2]
        if not skipping:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if not skipping and (tag in BLOCKS or (around and m[1] and stack[-1][0] == tag)):
            flush()
        if m[1]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in BLOCKS:  # ends an open paragraph, and an item an open item of the same list
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == "p" or (tag == stack[k][0] == "li"):
                    close(k)
                    skipping = bool(stack) and stack[-1][2]
                    break
                if stack[k][0] in LEFT_OUT or stack[k][0] in CONTAINERS or stack[k][0] in ("ul", "ol"):
                    break
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
            continue
        if tag == "br":
            text.append("\n")
        if tag == "body":  # ends an unclosed head
            close(next((k for k, s in enumerate(stack) if s[0] != "html"), len(stack)))
            skipping = False
        if tag in EMPTY or (m[3].endswith("/") and tag not in BLOCKS):
            continue
        names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[3]))
        inside = any(t == "article" for t, *_ in stack)
        out = skipping or tag in LEFT_OUT or (tag == "header" and not inside)
        noise = not out and tag not in ("html", "body", "article", "main") and bool(NOISE.search(names))
        if not out and (tag == "main" and seen != "main" or tag == "article" and not seen):
            seen, holders = tag, {k for _, k in around}
            marks = [k in holders for k in range(len(marks))]
        if noise:
            if tag not in BLOCKS:
                flush()
            around.append((len(stack), len(marks)))
            marks.append(False)
        if tag in ("ul", "ol") and not out and not noise:
            stack.append((tag, "", False))
        elif tag in CONTAINERS or out or noise:
            above = next((p for _, p, _ in reversed(stack) if p), "")
            own = ".".join([tag, *sorted({re.sub(r"\d+", "#", n) for n in names.split()})])
            stack.append((tag, f"{above}>{own}" if above else own, out))
    if not (stack and stack[-1][2]):
        text.append(page[at:])
        flush()
    return _without_noise(found, named, marks)


def _without_noise(found: list[tuple[str, str]], named: list[tuple[int, ...]], marks: list[bool]) -> list[tuple[str, str]]:
    """The blocks outside of elements named like noise, but for elements that hold the article itself."""
    if not marks:
        return found
    sizes, total = [0] * len(marks), 0
    for (_, text), around in zip(found, named):
        total += len(text)
        for k in around:
            sizes[k] += len(text)
    holding = {k for k, mark in enumerate(marks) if mark}
    for k, n in enumerate(sizes):  # outer ones first
        if 2 * n > total and k not in holding:
            plain = sum(len(t) for (_, t), around in zip(found, named) if holding.issuperset(around))
            if plain <= (1 - NEARLY_ALL) * n:
                holding.add(k)
    return [b for b, around in zip(found, named) if holding.issuperset(around)]


def _credits(found: list[tuple[str, str]]) -> dict[str, int]:
    """Characters below every container."""
    sums: dict[str, int] = {}
    for path, text in found:
        steps = path.split(">")
        for k in range(1, len(steps) + 1):
            p = ">".join(steps[:k])
            sums[p] = sums.get(p, 0) + len(text)
    return sums


def _deepest(sums: dict[str, int]) -> str:
    most = max(sums.values(), default=0)
    return max((p for p, n in sums.items() if n >= NEARLY_ALL * most), key=lambda p: (p.count(">"), p), default="")


def _whole(path: str) -> str:
    """The outermost article or main on a path; without one an empty path, which holds all blocks."""
    steps = path.split(">")
    top = next((k for k, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), -1)
    return ">".join(steps[:top + 1])


def host_paths(pages: DataFrame, html_column: str = "html", url: str = "url") -> DataFrame:
    """``host`` and ``path``, the container that its pages agree on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple, int] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("_html")):
                for path, n in _credits(blocks(page.as_py() or "")).items():
                    sums[host, path] = sums.get((host, path), 0) + n
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in sums], pa.string()), pa.array([p for _, p in sums], pa.string()),
                 pa.array(list(sums.values()), pa.int64())], names=["host", "path", "chars"])

    votes = (pages.select(_host(url), F.col(html_column).alias("_html")).mapInArrow(run, "host string, path string, chars long")
             .groupBy("host", "path").agg(F.sum("chars").alias("chars")))
    votes = cut_lineage(votes)
    most = votes.groupBy(F.col("host").alias("_h")).agg(F.max("chars").alias("_most"))
    depth = F.size(F.split("path", ">"))
    return (votes.join(most, F.col("host").eqNullSafe(F.col("_h"))).where(F.col("chars") >= NEARLY_ALL * F.col("_most"))
            .groupBy("host").agg(F.max(F.struct(depth.alias("depth"), "path")).alias("best"))
            .select("host", F.col("best.path").alias("path")))


def _host(url: str):
    return F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host")


def extract(pages: DataFrame, page: str = "page_id", html_column: str = "html", url: str = "url") -> DataFrame:
    """``page``, ``url`` and ``text`` of every row: blocks of the main text, parted by an empty line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for raw, path in zip(batch.column("_html"), batch.column("path").to_pylist()):
                found = blocks(raw.as_py() or "")
                inside = lambda p, top: p == top or p.startswith(top + ">")
                path = _whole(path or "")
                held = sum(len(t) for p, t in found if path and inside(p, path))
                if 2 * held <= sum(len(t) for _, t in found):  # another layout
                    path = _whole(_deepest(_credits(found)))
                texts.append("\n\n".join(t for p, t in found if not path or inside(p, path)))
            yield pa.RecordBatch.from_arrays([batch.column("_page"), batch.column("_url"), pa.array(texts, pa.string())],
                                             names=["page", "url", "text"])

    paths = cut_lineage(host_paths(pages, html_column, url)).withColumnRenamed("host", "_h")
    if paths.count() <= BROADCAST_HOSTS:
        paths = F.broadcast(paths)
    own = pages.select(F.col(page).alias("_page"), F.col(url).alias("_url"), F.col(html_column).alias("_html"), _host(url))
    own = own.join(paths, F.col("host").eqNullSafe(F.col("_h")), "left").select("_page", "_url", "_html", "path")
    return own.mapInArrow(run, f"page {own.schema['_page'].dataType.simpleString()}, url string, text string"
                          ).withColumnsRenamed({"page": page, "url": url})
