"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from few templates. A wrapper is a regular expression without unions over tags and
texts: it has fixed tags, fixed texts, text slots, optional items and repeated groups. It starts as the first
page's own token stream and is aligned with one page after another; each mismatch of texts becomes a slot, of
tags an optional item, and a sequence that follows itself a repeated group. The slots show where a host's
pages differ, and so which element holds the article.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptledger.llm.staging import prepare, staged

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|head)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s>/]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp small "
    "source span strong sub sup time tt u var wbr".split()
)
#: Elements that hold text and close by themselves where the next one begins.
TEXT_BLOCKS = set("p li dt dd td th tr h1 h2 h3 h4 h5 h6 hr option caption".split())
ASIDE_ELEMENTS = set("nav header footer aside button select menu dialog".split())
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disclaimer footer header login masthead menu nav navbar navigation newsletter notice popup promo related "
    "search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside those in a name, as in site-footer or comment-respond.
PLACE_WORDS = set(
    "area articles bar block bottom box button buttons container content form global group icons inner items left links "
    "list main modal module outer overlay panel post posts primary respond reply right secondary section signup site slot "
    "stories thread title top unit wrap wrapper".split()
)
#: Elements whose names tell how the page is laid out, as in <body class="has-sidebar">.
HOLDERS = set("html body main article".split())
LONGEST_GROUP = 6
MAIN_SHARE = 0.7
HOSTS_AT_ONCE = 1000
TEXT, GROUP = "text", "group"


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Texts ("text", raw text, ""), text blocks ("block", tag, "") and other elements ("open" or "close", tag, names)."""
    place = 0
    for found in TOKEN.finditer(page):
        if found.start() > place:
            yield TEXT, page[place : found.start()], ""
        place = found.end()
        if not found[3]:
            continue
        tag = found[3].lower()
        if tag in INLINE:
            if tag == "br":
                yield TEXT, " ", ""
        elif tag in TEXT_BLOCKS:
            yield "block", tag, ""
        elif found[2]:
            yield "close", tag, ""
        else:
            names = " ".join(sorted(" ".join(filter(None, n)) for n in NAMED.findall(found[4]))) if found[4] else ""
            yield "open", tag, names.lower()
    if place < len(page):
        yield TEXT, page[place:], ""


def is_aside(tag: str, names: str, around: list[str]) -> bool:
    """Whether an element is set apart from the article by its tag or by one of its whole names.

    ``around`` lists the elements that it lies in. The header of an article is the article's own, with its title.
    """
    if tag == "header" and any(outer.partition(" ")[0] == "article" for outer in around):
        return False
    if tag in ASIDE_ELEMENTS or tag in HOLDERS:
        return tag in ASIDE_ELEMENTS
    words = (set(filter(None, re.split(r"[^a-z]+", name))) for name in names.split())
    return tag == "form" or any(w & ASIDE_NAMES and w <= ASIDE_NAMES | PLACE_WORDS for w in words)


# A wrapper is a list of items [shape, optional, content, size]. The content of a text is a hash of the whole text or,
# for a slot, null; that of a group is the list of its items. ``size`` counts the characters seen in a text's place.


def text_hash(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_items(page: str) -> list[list]:
    """A page as a wrapper of itself, with repeated groups folded."""
    items: list[list] = []
    for kind, value, names in tokens(page):
        if kind == TEXT:
            words = value.split()
            if words and items and items[-1][0] == TEXT:
                items[-1][2:] = text_hash(items[-1][2] + " ".join(words)), items[-1][3] + len(value)
            elif words:
                items.append([TEXT, 0, text_hash(" ".join(words)), len(value)])
        elif kind == "close":
            items.append([f"/{value}", 0, None, 0])
        elif kind == "open" or not items or items[-1][0] != value:
            items.append([f"{value} {names}".strip(), 0, None, 0])
    return fold(items, set())


def group_shape(items: list[list]) -> str:
    return f"{GROUP} ({' | '.join(item[0] for item in items)})"


def merge(a: list[list], b: list[list]) -> list[list]:
    """Two pages' item lists of one shape as one: different texts leave a slot."""
    merged = []
    for x, y in zip(a, b):
        content = merge(x[2], y[2]) if x[0].startswith(GROUP) else x[2] if x[2] == y[2] else None
        merged.append([x[0], x[1] | y[1], content, x[3] + y[3]])
    return merged


def chain(a: list[list], b: list[list]) -> list[list]:
    """Two item lists of one shape that follow each other as one: a list that is the same on all pages stays fixed."""
    chained = []
    for x, y in zip(a, b):
        content = chain(x[2], y[2]) if x[0].startswith(GROUP) else text_hash(x[2] + y[2]) if x[2] and y[2] else None
        chained.append([x[0], x[1] | y[1], content, x[3] + y[3]])
    return chained


def fold(items: list[list], groups: set[str]) -> list[list]:
    """Join sequences that follow themselves into repeated groups, and lone ones of the shapes in ``groups``."""
    folded: list[list] = []
    for item in items:
        folded.append(item)
        for size in range(1, min(LONGEST_GROUP, len(folded)) + 1):
            tail = folded[-size:]
            shape = group_shape(tail)
            before = folded[-size - 1] if len(folded) > size else None
            if before and before[0] == shape:
                folded[-size - 1 :] = [[shape, before[1], chain(before[2], tail), 0]]
                break
            twin = folded[-2 * size : -size]
            if size > 1 and (shape in groups or (len(twin) == size and group_shape(twin) == shape)):
                start = -size if shape in groups else -2 * size
                folded[start:] = [[shape, 0, tail if shape in groups else chain(twin, tail), 0]]
                break
    return folded


def align(wrapper: list[list], page: list[list]) -> list[list]:
    """Generalise a wrapper so that it also matches another page's items."""
    groups = {item[0] for item in wrapper + page if item[0].startswith(GROUP)}
    wrapper, page = fold(wrapper, groups), fold(page, groups)
    aligned = []
    a, b = [item[0] for item in wrapper], [item[0] for item in page]
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            aligned += merge(wrapper[a0:a1], page[b0:b1])
        else:
            aligned += [[shape, 1, content, size] for shape, _, content, size in wrapper[a0:a1] + page[b0:b1]]
    return condense(aligned)


def condense(items: list[list]) -> list[list]:
    """Merge optional items of one shape and element that fill the same gap between fixed items.

    Without this, each irregular page would add its own items to a wrapper. Every text keeps its path of elements.
    """
    condensed: list[list] = []
    path: list[tuple] = [(None, {})]  # the gap and its open elements: (item, what it holds by shape)

    def end_gap() -> None:
        unclosed = set(map(id, path))
        todo = path[:1]
        while todo:
            node = todo.pop()
            item, held = node
            if item:
                condensed.append(item)
            if held is not None:
                if id(node) not in unclosed:
                    todo.append((["/" + item[0].partition(" ")[0], 1, None, 0], None))
                todo += sorted(reversed(held.values()), key=lambda inner: id(inner) not in unclosed)
        path[:] = [(None, {})]

    for item in items:
        shape, optional = item[:2]
        if optional and shape.startswith("/"):
            depth = next((d for d in range(len(path) - 1, 0, -1) if path[d][0][0].partition(" ")[0] == shape[1:]), 0)
            if depth:
                del path[depth:]
                continue
        if not optional or shape.startswith("/"):
            end_gap()
            condensed.append(item)
            continue
        siblings = path[-1][1]
        if shape in siblings:
            siblings[shape][0][:] = merge([siblings[shape][0]], [item])[0]
        else:
            leaf = shape == TEXT or shape.startswith(GROUP) or shape in TEXT_BLOCKS
            siblings[shape] = (list(item), None if leaf else {})
        if siblings[shape][1] is not None:
            path.append(siblings[shape])
    end_gap()
    return condensed


def main_element(wrapper: list[list]) -> tuple[str, str]:
    """The paths of the element with the article and of the innermost form or element named as an aside around it.

    The first is the innermost element with all texts that differ between pages. Texts of only some pages differ too.
    Where none do, as for a host with one page, all texts count. Texts set apart from the article never do, unless
    what sets them apart holds most of the text: then it is the article's own frame, the second path (or empty).
    """
    texts: list[tuple[bool, list[str], list[int], int]] = []
    path: list[tuple[str, bool]] = []

    def walk(items: list[list], some: int) -> None:
        for shape, optional, content, size in items:
            if shape.startswith(GROUP):
                walk(content, some | optional)
            elif shape == TEXT:
                if not any(aside and p.partition(" ")[0] in ASIDE_ELEMENTS for p, aside in path):
                    asides = [depth for depth, (_, aside) in enumerate(path, 1) if aside]
                    texts.append((content is None or bool(some | optional), [p for p, _ in path], asides, size))
            elif shape.startswith("/"):
                close(path, shape[1:])
            elif shape.split(" ")[0] not in TEXT_BLOCKS:
                tag, _, names = shape.partition(" ")
                path.append((shape, is_aside(tag, names, [p for p, _ in path])))

    walk(wrapper, 0)
    differing = [text for text in texts if text[0]] or texts

    def frames(counted: list[tuple], share: float) -> set[str]:
        sizes = Counter()
        for _, place, asides, size in counted:
            sizes.update({"/".join(place[:depth]): size for depth in asides})
        return {p for p, size in sizes.items() if size >= share * sum(text[3] for text in counted)}

    # Adverts may be all that differs between copies of a page, but they are not most of its text.
    frame = max(frames(differing, MAIN_SHARE) & frames(texts, 0.5), key=len, default="")

    def outside(counted: list[tuple]) -> list[list[str]]:
        return [p for _, p, asides, _ in counted if all(encloses("/".join(p[:depth]), frame) for depth in asides)]

    return "/".join(commonprefix(outside(differing) or outside(texts))), frame


def encloses(outer: str, inner: str) -> bool:
    """Whether the element at one path is the one at the other or around it."""
    return f"{inner}/".startswith(f"{outer}/")


def close(path: list[tuple], tag: str) -> None:
    """Leave the innermost open element of this tag; a stray end tag does nothing."""
    for depth in range(len(path) - 1, -1, -1):
        if path[depth][0].partition(" ")[0] == tag:
            del path[depth:]
            return


def main_text(page: str, element: str, frame: str = "") -> str | None:
    """The text of a page's main element, one line per block; null if the page has no such element.

    ``frame`` and what is around it are not set apart from the article, whatever their names.
    """
    blocks: list[list[str]] = [[]]
    path: list[tuple[str, bool, str]] = []
    seen = inside = not element
    for kind, value, names in tokens(page):
        if kind == TEXT:
            if inside:
                blocks[-1].append(value)
            continue
        if kind == "open":
            shape = f"{value} {names}".strip()
            at = f"{path[-1][2]}/{shape}" if path else shape
            aside = is_aside(value, names, [p for p, _, _ in path]) and not encloses(at, frame)
            path.append((shape, aside or bool(path) and path[-1][1], at))
        elif kind == "close":
            close(path, value)
        at, aside = (path[-1][2], path[-1][1]) if path else ("", False)
        here = not element or at == element or at.startswith(element + "/")
        seen |= here
        inside = here and not aside
        if blocks[-1]:
            blocks.append([])
    if not seen:
        return None
    lines = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host (``host``, ``wrapper`` as JSON, ``main`` and ``frame``: the paths of ``main_element``).

    ``pages`` has ``host`` and ``html``. Every page takes part. Each task first aligns its own pages, so a host with
    very many pages sends one wrapper per task on to be aligned with the others.
    """

    def table(wrappers: dict[str, list]) -> pa.RecordBatch:
        rows = [(host, json.dumps(w), *main_element(w)) for host, w in wrappers.items()]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "wrapper", "main", "frame"])

    def gather(batches: Iterator[pa.RecordBatch], read) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        for batch in batches:
            for host, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if host not in wrappers and len(wrappers) >= HOSTS_AT_ONCE:
                    yield table(wrappers)
                    wrappers = {}
                items = read(content or "")
                known = wrappers.get(host)
                same = known and [i[0] for i in known] == [i[0] for i in items]
                wrappers[host] = merge(known, items) if same else align(known, items) if known else items
        yield table(wrappers)

    schema = "host string, wrapper string, main string, frame string"
    partial = pages.select("host", "html").mapInArrow(lambda b: gather(b, page_items), schema)
    by_host = partial.select("host", "wrapper").repartition("host").sortWithinPartitions("host", "wrapper")
    return by_host.mapInArrow(lambda b: gather(b, json.loads), schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    The text is the article: no menus, headers, footers, sidebars, notices, adverts, forms, scripts or comments.
    Character references are decoded, white space within a block is one space and blocks are joined by newlines.
    A page without its host's main element is read by a wrapper of its own. Null and empty pages have an empty
    text; pages without a host in their url share a wrapper; repeated rows are repeated; no pages give no rows.
    """
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    wrappers = staged(infer_wrappers(rows), "wrappers").select("host", "main", "frame").dropDuplicates(["host"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            paths = zip(batch.column("main").to_pylist(), batch.column("frame").to_pylist())
            for page, (main, frame) in zip(batch.column("html"), paths):
                page = page.as_py() or ""
                text = main_text(page, main or "", frame or "")
                texts.append(main_text(page, *main_element(page_items(page))) if text is None else text)
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text"])

    joined = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "main", "frame")
    return joined.mapInArrow(extract, "page_id bigint, url string, text string")


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    prepare(spark)
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
