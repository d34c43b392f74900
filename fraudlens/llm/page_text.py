"""The main text of web pages, by a wrapper inferred for each host.

A wrapper is a regular expression without alternatives that all pages of a host match: a tree of elements that
may be optional or repeated, and of text slots. It grows by aligning one stream of tags and texts after another with
what is there. An element that a page lacks, or has in addition, becomes optional. One that comes back becomes
a repeated group together with what stood between. A text that differs becomes a slot; one that never does is part of the template.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.corpus import read, small_batches
from fraudlens.session import fresh_path

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?+)*+(?:>|\Z)"""
#: Comments, elements whose content is no markup, tags, declarations, and text. What is left open ends with the page.
_TOKENS = re.compile(rf"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|iframe|noframes|xmp)\b{_ATTRIBUTES}.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)"""
                     rf"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]++|<)""", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
#: Elements that end the line of text before them.
_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol option p pre search section select summary table tbody tfoot thead tr ul""".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CELLS = frozenset(("td", "th"))
#: Elements that are never part of an article, and words in the names of such elements.
_OTHER_TAGS = frozenset("aside button dialog footer form head menu nav noscript select svg template".split())
_OTHER_WORDS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo related replies search share sharing sidebar social sponsor
    sponsored subscribe toolbar""".split())
_HEADER_WORDS = frozenset(("header", "masthead"))
#: An open element of these keeps an end tag inside it from closing anything outside.
_FENCES = frozenset(("table", "td", "th"))
#: Elements nested deeper than this count as part of the one around them.
_DEEPEST = 60
#: A text is part of the template if it stands in the same slot of all pages, and of so many at least.
_TEMPLATE_PAGES = 3


class Element:
    """An open element: its path in the page, and whether it is or lies in an article, main part, or other matter."""

    __slots__ = ("tag", "path", "area")

    def __init__(self, tag: str, path: str, area: str):
        self.tag, self.path, self.area = tag, path, area


def _area(tag: str, names: str, outer: str) -> str:
    """``article``, ``main``, ``other`` or nothing, for an element with these names inside ``outer``."""
    if outer == "other":
        return outer
    words = set(re.findall("[a-z]+", names))
    whole_page = tag in ("html", "body")
    if not whole_page and (tag in _OTHER_TAGS or words & _OTHER_WORDS):
        return "other"
    if outer == "article":
        return outer
    if not whole_page and (tag == "header" or words & _HEADER_WORDS):
        return "other"
    return "article" if tag == "article" or "articlebody" in words else "main" if tag == "main" or "main" in words and not whole_page else outer


def read_page(page: str) -> Iterator[tuple[str, str, str, str]]:
    """The stream of a page: what happens (``open``, ``close``, ``text``, ``line``), the path of the element, its area, and the text.

    Inline markup is left out, and missing end tags are supplied as browsers do.
    """
    stack = [Element("", "", "")]

    def close_to(found: int) -> Iterator[tuple[str, str, str, str]]:
        while len(stack) > found:
            gone = stack.pop()
            yield "close", gone.path, gone.area, ""

    def nearest(tags: frozenset[str] | tuple[str, ...], fences: frozenset[str] | tuple[str, ...]) -> int:
        for n in range(len(stack) - 1, 0, -1):
            if stack[n].tag in tags:
                return n
            if stack[n].tag in fences:
                return 0
        return 0

    for token in _TOKENS.finditer(page):
        text = token["text"]
        if text is not None:
            yield "text", stack[-1].path, stack[-1].area, html.unescape(text) if "&" in text else text
            continue
        tag = token["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCKS:
            yield "line", "", "", ""
        elif tag == "br" or tag in _CELLS:
            yield "text", stack[-1].path, stack[-1].area, " "
        if token["end"]:
            if found := nearest((tag,), _FENCES - {tag} if tag not in ("tr", "tbody", "thead", "tfoot", "table") else ()):
                yield from close_to(found)
            continue
        if tag in _EMPTY:
            continue
        names = " ".join("".join(m) for m in _NAMES.findall(token["attributes"])).lower() if "=" in token["attributes"] else ""
        area = _area(tag, names, stack[-1].area)
        if tag not in _BLOCKS and tag not in _CELLS and area == stack[-1].area:
            continue
        if tag in _BLOCKS and (found := nearest(("p",), _FENCES)):
            yield from close_to(found)
        if tag == "li":
            found = nearest(("li",), ("ul", "ol", "menu", *_FENCES))
        elif tag in ("dt", "dd"):
            found = nearest(("dt", "dd"), ("dl", *_FENCES))
        elif tag == "tr" or tag in _CELLS:
            found = nearest(("tr",) if tag == "tr" else ("td", "th"), ("table",))
        else:
            found = 0
        if found:
            yield from close_to(found)
        if len(stack) > _DEEPEST:
            continue
        area = _area(tag, names, stack[-1].area)
        label = ".".join([tag, *re.sub(r"[\d/]+", "0", names).split()])
        stack.append(Element(tag, f"{stack[-1].path}/{label}", area))
        yield "open", stack[-1].path, area, ""
    yield "line", "", "", ""
    yield from close_to(1)


def _new_node() -> dict:
    """An element of a wrapper: areas and elements inside by label in page order, groups that repeat, its text's checksum."""
    return {"optional": False, "groups": [], "text": None, "area": "", "inside": {}}


def _repeat(node: dict, first: str, last: str) -> None:
    if [first, last] not in node["groups"]:
        node["groups"].append([first, last])


def align(known: dict, other: dict) -> None:
    """Make ``known`` match all that ``other`` matches as well."""
    if known["text"] != other["text"]:
        known["text"] = "*"
    inside, at = known["inside"], -1
    order = list(inside)
    for label in order:
        if label not in other["inside"]:
            inside[label]["optional"] = True
    for label, element in other["inside"].items():
        if label not in inside:
            inside[label] = element
            element["optional"] = True
            at += 1
            order.insert(at, label)
            continue
        place = order.index(label)
        if place < at:
            _repeat(known, label, order[at])
        at = max(at, place)
        inside[label]["optional"] |= element["optional"]
        align(inside[label], element)
    known["inside"] = {label: inside[label] for label in order}
    for first, last in other["groups"]:
        _repeat(known, first, last)


def infer(page: str) -> dict:
    """The wrapper of one page. Elements that come back are aligned with each other."""
    root = _new_node()
    open_nodes, labels, last, texts = [root], [""], [None], [[]]
    for event, path, area, text in read_page(page):
        if event == "open":
            node = _new_node()
            node["area"] = area
            open_nodes.append(node)
            labels.append(path.rpartition("/")[2])
            last.append(None)
            texts.append([])
        elif event == "text":
            texts[-1].append(text)
        elif event == "close":
            node, label = open_nodes.pop(), labels.pop()
            last.pop()
            said = " ".join("".join(texts.pop()).split())
            node["text"] = zlib.crc32(said.encode("utf-8", "replace")) if said else None
            around = open_nodes[-1]["inside"]
            if label in around:
                _repeat(open_nodes[-1], label, last[-1])
                align(around[label], node)
            else:
                around[label] = node
            last[-1] = label
    return root


def slots(wrapper: dict, pages: int) -> dict[str, str]:
    """The paths of a wrapper's content: texts in articles, in main parts, and other texts that vary from page to page."""
    found = {}

    def visit(node: dict, path: str) -> None:
        if node["area"] == "other":
            return
        fixed = pages >= _TEMPLATE_PAGES and node["text"] not in ("*", None) and not node["optional"]
        if node["area"] or not fixed:
            found[path] = node["area"] or "rest"
        for label, element in node["inside"].items():
            visit(element, f"{path}/{label}")

    visit(wrapper, "")
    return found


def extract(page: str, content: dict[str, str]) -> str:
    """The lines of the page's article; without one, of its main part; without that, of all other content slots."""
    lines, parts = {"article": [], "main": [], "rest": []}, {}
    for event, path, _, text in read_page(page):
        if event == "text":
            if area := content.get(path):
                parts.setdefault(area, []).append(text)
        elif event == "line" and parts:
            for area, pieces in parts.items():
                if line := " ".join("".join(pieces).split()):
                    lines[area].append(line)
            parts = {}
    return "\n".join(lines["article"] or lines["main"] or lines["rest"])


_WRAPPERS = "host string, salt int, pages long, wrapper string"


def _wrapper_batch(found: dict[tuple, tuple[int, dict]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([host for host, _ in found], pa.string()), pa.array([salt for _, salt in found], pa.int32()),
         pa.array([pages for pages, _ in found.values()], pa.int64()), pa.array([json.dumps(w) for _, w in found.values()], pa.string())],
        ["host", "salt", "pages", "wrapper"])


def _add(found: dict[tuple, tuple[int, dict]], key: tuple, pages: int, wrapper: dict) -> None:
    if key in found:
        before, known = found[key]
        align(known, wrapper)
        found[key] = before + pages, known
    else:
        found[key] = pages, wrapper


def _merge(wrappers: DataFrame) -> DataFrame:
    """One wrapper per host and salt. Each task holds one at a time, whatever the number to merge."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[int, dict]] = {}
        for batch in batches:
            for host, salt, pages, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                if found and (host, salt) not in found:
                    yield _wrapper_batch(found)
                    found = {}
                _add(found, (host, salt), pages, json.loads(wrapper))
        yield _wrapper_batch(found)

    return (wrappers.repartition("host", "salt").sortWithinPartitions("host", "salt", "wrapper").mapInArrow(run, _WRAPPERS))


def infer_wrappers(pages: DataFrame, salts: int = 16) -> DataFrame:
    """One row per host of the ``html`` of all pages: ``host``, ``pages`` (their number) and ``wrapper`` (JSON).

    Tasks align the pages they read. What they found for a host is then merged in up to ``salts`` tasks, and at last in one,
    so the pages of a busy host never meet in one task. Pages without a host share the host null.
    """
    small_batches(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[int, dict]] = {}
        for batch in batches:
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                _add(found, (host, 0), 1, infer(page or ""))
            if len(found) > 5000:
                yield _wrapper_batch(found)
                found = {}
        yield _wrapper_batch(found)

    partial = pages.select("host", "html").mapInArrow(run, _WRAPPERS)
    spread = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(salts)).cast("int"))
    return _merge(_merge(spread).withColumn("salt", F.lit(0))).drop("salt")


@lru_cache(maxsize=2000)
def _content(wrapper: str) -> dict[str, str]:
    return json.loads(wrapper)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of their whole ``html``, by the wrappers of their hosts.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out, and nothing else.
    White space inside a block becomes one space, and blocks are joined by line breaks. Null or empty pages, and
    pages without any content, have an empty text. Rows and other columns stay as they are; a column already named ``text`` is replaced.
    """
    spark = pages.sparkSession
    # Names that no column of the input has.
    host, busy, content, key = (next(n for k in range(len(pages.columns) + 1) if (n := f"_{name}{k}") not in pages.columns)
                                for name in ("host", "busy", "content", "key"))
    placed = pages.withColumn(host, F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)))

    @F.arrow_udf("string")
    def content_of(counts: pa.Array, wrappers: pa.Array) -> pa.Array:
        return pa.array([json.dumps(slots(json.loads(w), n)) for n, w in zip(counts.to_pylist(), wrappers.to_pylist())], pa.string())

    @F.arrow_udf("string")
    def text_of(texts: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array([extract(t or "", _content(c)) for t, c in zip(texts.to_pylist(), contents.to_pylist())], pa.string())

    path = fresh_path(spark, "wrappers")
    (infer_wrappers(placed.select(F.col(host).alias("host"), "html"))
     .select("host", "pages", content_of("pages", "wrapper").alias("content")).write.parquet(path))
    known = spark.read.parquet(path)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = known.agg(F.sum("pages")).first()[0] or 0
    # Fewer hosts than parts can each hold more than one part's share of the pages, so these fit a broadcast.
    # Their pages are spread evenly instead of meeting in the part of their host.
    shared = F.col("pages") * parts > total
    return (placed
            .join(F.broadcast(known.where(shared).select(F.col("host").alias(host), F.col("content").alias(busy))), host, "left")
            .withColumn(key, F.when(F.col(busy).isNull(), F.col(host)).otherwise(F.concat(F.lit(" "), F.monotonically_increasing_id())))
            .join(known.where(~shared).select(F.col("host").alias(key), "content").withColumnRenamed("content", content), key, "left")
            .withColumn("text", text_of("html", F.coalesce(busy, content))).drop(host, busy, content, key))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    return (extract_text(read(spark, root, "pages")).select("page_id", "url", "text")
            .withColumn("n_chars", F.char_length("text").cast("long")))
