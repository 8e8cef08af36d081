"""Extract main texts of web pages with wrappers inferred for each host.

A page is read as a stream of tags and texts. Streams of one host are aligned one after the other into a
union-free regular expression: elements that repeat become a group with ``+``, elements that some streams
lack become optional with ``?``, and texts become slots. Slots carry sums over all pages of the host (text,
linked text), from which the wrapper picks the element that holds the article, one for each layout of the host.
Extraction then keeps the slots inside it, without navigation, headers, footers, adverts, forms or comments.

Null and empty pages give an empty text, and so do pages without an article. Pages without a host in their
URL share a wrapper. Repeated pages each get a row. An empty table gives no rows.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tributary.llm.common import map_texts, slices, table, written

_OPEN = re.compile(r"<(?:!--|[!?]|(/?)([a-zA-Z][^\s/>]*))")
# The rest of a tag: its end is the first > outside quotes.
_CLOSE = re.compile(r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements below this depth count as children of the one at this depth when streams are aligned.
DEEPEST = 100

# Elements whose content is text of a program, a style or a control, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "svg", "iframe", "select"}
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
# Elements that hold no content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements inside a line of text; all others start and end blocks.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
# Elements that a new one of the same kind ends.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Elements, and words in class, id or role, that never belong to an article.
ASIDE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "cookie", "cookies", "consent", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "search", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}


def is_aside(label: str, in_article: bool) -> bool:
    tag, *names = re.split(r"[^a-z0-9]+", label)
    return tag in ASIDE_TAGS or bool(ASIDE_WORDS.intersection(names)) or (not in_article and (tag == "header" or "header" in names))


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str | None, int]]:
    """The element paths of a page in order, each with a block of text or None, and the linked characters.

    A page is read once from start to end, whatever its markup: after a tag with a quote that never ends, tags end at
    the next >, and after the last > there are only texts.
    """
    last, quotes_end = page.rfind(">"), True
    stack: list[str] = []
    text: list[str] = []
    at, linked, in_link = 0, 0, False

    def flush():
        words = " ".join(html.unescape("".join(text)).split()) if text else ""
        text.clear()
        return (tuple(stack), words, linked) if words else None

    while m := _OPEN.search(page, at):
        comment = m[0] == "<!--"
        if m.start() > last and not comment:
            break
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += (m.start() - at) * in_link
        if comment:
            close = page.find("-->", m.end())
            at = close + 3 if close >= 0 else len(page)
            continue
        close = _CLOSE.match(page, m.end()) if m[2] and quotes_end else None
        quotes_end = quotes_end and bool(close or not m[2])
        at = close.end() if close else page.index(">", m.end()) + 1
        if not m[2]:
            continue
        tag, end = m[2].lower(), bool(m[1])
        if tag == "br":
            text.append(" ")
        elif tag in INLINE:
            in_link = not end if tag == "a" else in_link
        elif tag in RAW:
            # A page that never ends such an element has nothing else to read.
            close = None if end else _RAW_END[tag].search(page, at)
            at = at if end else close.end() if close else len(page)
        elif tag not in VOID:
            if found := flush():
                yield found
            linked, in_link = 0, False
            tags = [x.split(".")[0] for x in stack]
            if end:
                if tag in tags:
                    del stack[len(tags) - 1 - tags[::-1].index(tag) :]
                continue
            if tags and (tags[-1] == "p" or tags[-1] in ENDED_BY_NEXT.get(tag, ())):
                stack.pop()
            names = " ".join(v.strip("\"'") for _, v in _NAMES.findall(page, m.end(), at - 1))
            # Numbers in names tell elements apart, not kinds of elements.
            stack.append(".".join([tag, *sorted({w for w in re.split(r"[\W\d_]+", names.lower()) if w})]))
            yield tuple(stack), None, 0
    text.append(page[at:])
    if found := flush():
        yield found


# A wrapper node is [label, how often, children]; how often is "", "?", "+" or "*".
def _often(a: str, b: str, repeated: bool = False) -> str:
    optional = "?" in a + b or "*" in a + b
    many = repeated or "+" in a + b or "*" in a + b
    return {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[optional, many]


def fold(children: list) -> list:
    """Neighbours of one kind become one repeated group."""
    out: list = []
    for label, often, inner in children:
        if out and out[-1][0] == label:
            out[-1] = [label, _often(out[-1][1], often, True), align(out[-1][2], inner)]
        else:
            out.append([label, often, inner])
    return out


def align(a: list, b: list) -> list:
    """One expression for two sequences: the longest common one, with all mismatches optional."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = 1 + best[i + 1][j + 1] if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append([a[i][0], _often(a[i][1], b[j][1]), align(a[i][2], b[j][2])])
            i, j = i + 1, j + 1
        else:
            left = j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]
            label, often, inner = a[i] if left else b[j]
            out.append([label, _often(often, "?"), inner])
            i, j = i + left, j + (not left)
    return fold(out)


def page_stream(found: list[tuple[tuple[str, ...], str | None, int]]) -> list:
    """The elements and text slots (#) of a page as nested lists, repeats folded."""
    root: list = ["", "", []]
    open_: list = [root]
    for path, text, _ in found:
        del open_[min(len(path), DEEPEST) + (text is not None) :]
        node = ["#" if text is not None else path[-1], "", []]
        open_[-1][2].append(node)
        if text is None:
            open_.append(node)

    def folded(children: list) -> list:
        return fold([[label, often, folded(inner)] for label, often, inner in children])

    return folded(root[2])


def expression(children: list) -> str:
    """A wrapper as text: elements in angle brackets, text slots as #."""
    out = []
    for label, often, inner in children:
        body = "#" if label == "#" else f"<{label}>{expression(inner)}</{label.split('.')[0]}>"
        out.append(f"({body}){often}" if often else body)
    return "".join(out)


def article_slots(slots: dict[tuple[str, ...], tuple[int, int]]) -> list[tuple[str, ...]]:
    """The paths whose texts belong to the article; ``slots`` has characters and linked characters by path."""

    def useful(path: tuple[str, ...]) -> bool:
        inside = False
        for label in path:
            if is_aside(label, inside):
                return False
            inside = inside or label.split(".")[0] in ("article", "main")
        return True

    weight = {p: chars - linked for p, (chars, linked) in slots.items() if useful(p)}
    under: dict[tuple[str, ...], int] = {}
    for path, n in weight.items():
        for k in range(len(path) + 1):
            under[path[:k]] = under.get(path[:k], 0) + n
    total = under.get((), 0)
    named = [p for p, n in under.items() if p and p[-1].split(".")[0] in ("article", "main") and 2 * n >= total]
    if named:
        region = max(named, key=len)
    else:
        region = ()
        below: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
        for p in under:
            if p:
                below.setdefault(p[:-1], []).append(p)
        while inner := [p for p in below.get(region, []) if under[p] >= 0.8 * under[region]]:
            if inner[0] in weight and inner[0][-1].split(".")[0] in ("p", "h1", "li"):
                break
            region = inner[0]
    return sorted(p for p in weight if p[: len(region)] == region)


def host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))


def infer_wrappers(pages: DataFrame, *, url: str = "url", page: str = "html") -> DataFrame:
    """Per host: ``wrapper``, the expression that all its pages match, and ``slots``, the paths of the article.

    Streams are folded and counted by Spark before a host's different streams are aligned, so a host with
    very many pages costs no more than one with as many layouts.
    """
    rows = pages.select(host(pages[url]).alias("host"), F.coalesce(pages[page], F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str, str], list[int]] = {}
        for batch in batches:
            for part in slices(batch):
                for name, text in zip(part.column("host").to_pylist(), part.column("text").to_pylist(), strict=True):
                    found = list(blocks(text))
                    stream = json.dumps(page_stream(found), separators=(",", ":"))
                    for path, words, linked in found:
                        if words is not None:
                            sums = seen.setdefault((name, stream, json.dumps(path)), [0, 0])
                            sums[0] += len(words)
                            sums[1] += min(linked, len(words))
                if len(seen) > 50_000:
                    yield _batch(seen)
                    seen = {}
        yield _batch(seen)

    sums = (
        rows.mapInArrow(read, "host string, stream string, path string, chars long, linked long")
        .groupBy("host", "stream", "path")
        .agg(F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    )

    def infer(frame):
        import pandas as pd

        wrapper: list | None = None
        for stream in sorted(frame["stream"].unique(), key=lambda s: (len(s), s)):
            wrapper = json.loads(stream) if wrapper is None else align(wrapper, json.loads(stream))
        # Pages without any slot of the article found so far have another layout, with an article of its own.
        kept, rest = [], frame
        while len(rest):
            by_path = rest.groupby("path")[["chars", "linked"]].sum()
            slots = {tuple(json.loads(p)): (int(c), int(n)) for p, c, n in by_path.itertuples()}
            own = [json.dumps(p) for p in article_slots(slots)]
            if not own:
                break
            kept += own
            rest = rest[~rest["stream"].isin(rest["stream"][rest["path"].isin(own)])]
        return pd.DataFrame({"host": [frame["host"].iloc[0]], "wrapper": [expression(wrapper or [])], "slots": [kept]})

    return sums.groupBy("host").applyInPandas(infer, "host string, wrapper string, slots array<string>")


def _batch(seen: dict[tuple[str, str, str], list[int]]) -> pa.RecordBatch:
    keys = list(zip(*seen, strict=True)) or [[], [], []]
    values = list(zip(*seen.values(), strict=True)) or [[], []]
    arrays = [*(pa.array(k, pa.string()) for k in keys), *(pa.array(v, pa.int64()) for v in values)]
    return pa.RecordBatch.from_arrays(arrays, ["host", "stream", "path", "chars", "linked"])


def extract_texts(pages: DataFrame, *, url: str = "url", page: str = "html", carry: Sequence[str] | None = None) -> DataFrame:
    """Each page's input columns as ``row`` and its main ``text``, blocks separated by an empty line."""
    wrappers = written(infer_wrappers(pages, url=url, page=page).select("host", "slots"), "wrappers")
    kept = list(pages.columns if carry is None else carry)
    keyed = pages.select(F.struct(*(pages[c] for c in kept)).alias("row"), pages[page].alias("page"), host(pages[url]).alias("host"))
    # Spark broadcasts the wrappers if the written table is small, and splits hot hosts if it isn't.
    joined = keyed.join(wrappers, "host", "left").select(F.col("row").alias("source"), "page", "slots")

    def start():
        sets: dict[tuple[str, ...], set[tuple[str, ...]]] = {}

        def extract(texts: list[str], slots: list[list[str] | None]) -> dict[str, list]:
            out = []
            for text, own in zip(texts, slots, strict=True):
                key = tuple(own or ())
                if key not in sets:
                    if len(sets) > 1000:
                        sets.clear()
                    sets[key] = {tuple(json.loads(p)) for p in key}
                out.append("\n\n".join(w for path, w, _ in blocks(text) if w is not None and path in sets[key]))
            return {"text": out}

        return extract

    found = map_texts(joined, "page", ["source"], [StructField("text", StringType())], start, beside=["slots"])
    return found.select(F.col("row.source").alias("row"), "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = extract_texts(table(spark, folder, "pages"), carry=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))
