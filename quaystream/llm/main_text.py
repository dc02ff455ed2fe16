"""The main text of web pages, by comparing each page with its nearest neighbour.

Pages of one site share their frame. Pages are sorted by host and path, and each
is aligned with the page next to it: lines in their longest common subsequence
belong to the frame and go. Pages of one host with equal lines are compared as
one, else copies of a page would delete each other's article. Markup then checks what the comparison found: menus,
forms, scripts and the like are never text, and single lines inside an element
marked as the article are kept even if a neighbour quotes them. Where a page marks
several elements so, such as teasers beside its story, those that the neighbour
repeats whole belong to the frame.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaystream.llm.storage import stored
from quaystream.llm.url_rules import url_parts
from quaystream.sources.tables import read_table

#: Elements whose text is never part of the article.
FRAME = frozenset("head nav footer aside form script style noscript template button select textarea iframe svg "
                  "dialog menu".split())
#: Words in a class, id or role that mark such an element.
FRAME_WORDS = re.compile(r"(?i)(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(?:ad|ads|advert|advertisement|banner|comments?|cookies?|consent|footer|menu|"
                         r"nav|navigation|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|"
                         r"subscribe|complementary|contentinfo)(?:$|[\s_-])")
#: Elements that hold the article, whatever their class says of the page's layout.
WRAPPERS = frozenset("html body main article".split())
#: Elements that end where another of the group begins, and the elements that keep the two apart.
ENDED_BY_NEXT = {name: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for name in group}
CONTAINERS = frozenset("ul ol dl table".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^<>]*>|<(script|style|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|$)"
                  r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMED = re.compile(r"(?i)\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")


def _left_open(opened: list[tuple[str, bool, int]], name: str) -> int | None:
    """The place in ``opened`` of an element without an end tag that a new element ``name`` ends."""
    group = ENDED_BY_NEXT.get(name, ())
    for k in range(len(opened) - 1, -1, -1):
        inner = opened[k][0]
        if inner in group or inner == "p":
            return k
        if inner in CONTAINERS or not group and inner not in INLINE:
            return None
    return None


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """(line, number of the article element around it or 0) for every block of text that isn't marked as frame."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, int]] = []  # element, whether its text is frame, the article it lies in
    frame, article, articles = False, 0, 0

    def end_line() -> None:
        line = " ".join(html.unescape("".join(parts)).split())
        if line:
            lines.append((line, article))
        parts.clear()

    page, at = page or "", 0
    for tag in _TAG.finditer(page):
        if not frame:
            parts.append(page[at:tag.start()])
        at, name = tag.end(), (tag[3] or "").lower()
        if not name or name in INLINE and not tag[4]:
            continue
        if name not in INLINE:
            end_line()
        if tag[2]:
            depth = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == name), None)
            if depth is not None:
                del opened[depth:]
        elif name not in VOID and not tag[4].endswith("/"):
            if name not in INLINE:
                del opened[len(opened) if (k := _left_open(opened, name)) is None else k:]
                frame, article = opened[-1][1:] if opened else (False, 0)
            marked = name not in WRAPPERS and any(FRAME_WORDS.search(" ".join(filter(None, m.groups()))) for m in _NAMED.finditer(tag[4]))
            hidden = name in FRAME or marked or name == "header" and not article
            if name in ("article", "main") and not article:
                article = articles = articles + 1
            opened.append((name, frame or hidden, article))
        frame, article = opened[-1][1:] if opened else (False, 0)
    if not frame:
        parts.append(page[at:])
    end_line()
    return lines


def common_lines(a: list, b: list) -> list[int]:
    """Indexes in ``a`` of a longest common subsequence with ``b``.

    A row of the usual table is one number, with a bit per line of ``b``: zero where the
    common subsequence grows (H. Hyyrö, "Bit-parallel LCS-length computation revisited", 2004).
    """
    places: dict = {}
    for k, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << k
    row, rows, all_lines = (1 << len(b)) - 1, [], (1 << len(b)) - 1
    for line in a:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & all_lines
        rows.append(row)
    out, i, j = [], len(a), len(b)
    while i and j:
        if rows[i - 1] >> j - 1 & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> j - 1 & 1:
            out.append(i)
            j -= 1
    return out[::-1]


def frame_lines(articles: list[int], common: list[int]) -> list[int]:
    """Which of the lines that a page has in ``common`` with its neighbour belong to the frame.

    ``articles`` has the number of the article element around each line, or 0. Without such
    elements all common lines do. Else only whole elements do, and none if they are the greater
    part of the page: then the neighbour is another version of it.
    """
    if not any(articles):
        return common
    met = set(common)
    own = {a for k, a in enumerate(articles) if k not in met}
    whole = [k for k in common if articles[k] not in own]
    return whole if 2 * len(whole) < len(articles) else []


def _parse(pages: DataFrame) -> DataFrame:
    """``pages`` with their lines and the article element around each, in place of the HTML."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(p) for p in batch.column("_html").to_pylist()]
            # With an article element, lines outside it have no claim to be text.
            found = [[x for x in lines if x[1]] or lines for lines in found]
            others = [c for c in batch.schema.names if c != "_html"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others),
                 pa.array([[x[0] for x in f] for f in found], pa.list_(pa.string())),
                 pa.array([[x[1] for x in f] for f in found], pa.list_(pa.int32()))], [*others, "lines", "articles"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.schema if f.name != "_html")
    return pages.mapInArrow(parse, f"{kinds}, lines array<string>, articles array<int>")


def _with_edges(pages: DataFrame) -> DataFrame:
    """``pages`` in ranges (column ``part``) of their order by host and path.

    Each range also has the page before its first and the one after its last, marked as
    ``edge``, so that where ranges end makes no difference.
    """
    ranges = stored(pages.repartitionByRange("host", "path", "row").withColumn("part", F.spark_partition_id()))
    page, order = F.struct(*pages.columns), F.struct("host", "path", "row")
    ends = ranges.groupBy("part").agg(F.min_by(page, order).alias("first"), F.max_by(page, order).alias("last"))
    by_part = Window.orderBy("part")  # one row per range
    edges = ends.select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    edges = edges.select("part", F.explode(F.array("before", "after")).alias("page")).filter("page IS NOT NULL")
    return ranges.withColumn("edge", F.lit(False)).unionByName(edges.select("part", "page.*", F.lit(True).alias("edge")))


def _shared(pages: DataFrame) -> DataFrame:
    """(row, shared): indexes of the frame lines that a page has in common with the page before it on
    its host or, for the first one, with the page after it."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def beside(a, b):
            return a is not None and (a["part"], a["host"]) == (b["part"], b["host"])

        def frame(page, other):
            return {"row": page["row"],
                    "shared": frame_lines(page["articles"], common_lines(page["hashes"], other["hashes"]))}

        schema = pa.schema([("row", pa.int64()), ("shared", pa.list_(pa.int32()))])
        before = None
        first = False  # whether ``before`` is the first page of its host
        for batch in batches:
            out = []
            for page in batch.to_pylist():
                known = beside(before, page)
                if known and first and not before["edge"]:
                    out.append(frame(before, page))
                if known and not page["edge"]:
                    out.append(frame(page, before))
                before, first = page, not known
            yield pa.RecordBatch.from_pylist(out, schema)

    return (_with_edges(pages).repartition("part").sortWithinPartitions("part", "host", "path", "row")
            .mapInArrow(align, "row long, shared array<int>").filter(F.size("shared") > 0))


def main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, in place of its HTML.

    Blocks are joined by one space. A null or empty page has an empty text. Copies
    of a page on one host have the same text, and keep all their lines if the host
    has no other page; pages without a host are neighbours of each other; a column named
    ``text`` is replaced, and an empty table stays empty.
    """
    rows = pages.withColumn("row", F.monotonically_increasing_id())
    host, path = url_parts(F.col(url))
    others = [c for c in pages.columns if c not in (page, "text")]
    lines = stored(_parse(rows.select("row", F.col(page).alias("_html"), host.alias("host"), path.alias("path"),
                                      F.struct(*others).alias("own"))), compression="zstd")
    copy = F.struct("host", F.sha2(F.array_join("lines", "\n"), 256).alias("lines"))
    compared = lines.filter(F.size("lines") > 0).withColumn("copy", copy)
    hashes = F.transform("lines", lambda x: F.xxhash64(x))
    first = F.min(F.struct("path", "row", hashes.alias("hashes"), "articles")).alias("first")
    firsts = stored(compared.groupBy("copy").agg(first).select("copy", "copy.host", "first.*"))
    found = _shared(firsts.drop("copy")).join(firsts.select("row", "copy"), "row").drop("row")
    shared = stored(compared.select("row", "copy").join(found, "copy").select("row", "shared"))
    left = F.when(F.col("shared").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x, k: ~F.array_contains("shared", k)))
    return lines.join(shared, "row", "left").select("own.*", F.array_join(left, " ").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
