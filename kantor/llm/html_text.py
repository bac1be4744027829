"""Main text of web pages: differencing against the page with the nearest URL.

Pages of one host are put in the order of their URLs, and each is compared with the page
before or after it, whichever URL has more in common with its own.  Copies and near copies
of a page say nothing about the site and are passed over.  The lines of both pages are
aligned by longest common subsequence; a line that both share belongs to the site, not to
the article, and is deleted.

The comparison alone would also delete article text that two pages quote, and keep menus
and notices that differ from page to page.  Where markup says what a line is, markup
decides: lines inside an article or main element stay, and lines inside menus, headers,
footers, sidebars, notices, adverts, forms and comments go.  The comparison decides all
other lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kantor.session import scratch_path, store

HIDDEN = frozenset("script style template noscript head title iframe object svg math select textarea button".split())
SITE = frozenset("nav header footer aside form dialog menu".split())
MAIN = frozenset("article main".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Whole class names, ids and roles that mark parts of a site around an article.
SITE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie footer header menu nav navbar navigation "
    "newsletter notice popup promo related reply share sidebar social sponsor sponsored subscribe widget "
    "ad-banner ad-container comment-form comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu main-nav "
    "newsletter-signup page-footer page-header post-navigation related-articles related-posts share-buttons site-footer site-header "
    "site-nav social-links social-share".split())
KEPT, DROPPED, OPEN = 1, -1, 0
# Pages are near copies when they share this part of their lines and of their characters.
NEAR_COPY = 0.9


class Lines(HTMLParser):
    """Collects the text blocks of a page, each with what the markup says about it.

    Class words drop neither a main or article element nor one that holds it.  An article
    inside another is a comment on it or a teaser, and goes with what surrounds it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int]] = []
        self._lines: list[tuple[str, int, tuple[int, ...]]] = []
        self._text: list[str] = []
        self._open: list[tuple[str, int | None, tuple[int, ...]]] = []
        self._state: int | None = OPEN  # None where text is not shown
        self._marks: tuple[int, ...] = ()  # numbers of the open elements that class words mark
        self._n_marks = 0
        self._cleared: set[int] = set()  # marked elements that hold the article

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        outermost = tag in MAIN and all(element != "article" for element, _, _ in self._open)
        self._open.append((tag, self._state, self._marks))
        if self._state is None or tag in HIDDEN:
            self._state = None
            return
        if outermost:
            self._cleared.update(self._marks)
        elif tag not in ("html", "body") and _marks_site(attrs):
            self._marks += (self._n_marks,)
            self._n_marks += 1
        if tag in SITE and not (tag == "header" and self._state == KEPT):
            self._state = DROPPED
        elif tag in MAIN and self._state == OPEN:
            self._state = KEPT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                _, self._state, self._marks = self._open[at]
                del self._open[at:]
                return
            if tag in INLINE and self._open[at][0] not in INLINE:
                return  # closes nothing in its block

    def handle_data(self, data: str) -> None:
        if self._state is not None:
            self._text.append(data)

    def _end_block(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line and self._state is not None:
            self._lines.append((line, self._state, self._marks))

    def close(self) -> None:
        super().close()
        self._end_block()
        self.found = [(line, state if self._cleared.issuperset(marks) else DROPPED) for line, state, marks in self._lines]


def _marks_site(attrs: list[tuple[str, str | None]]) -> bool:
    marks = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
    return not SITE_WORDS.isdisjoint(marks.replace("_", "-").split())


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """(line, KEPT, DROPPED or OPEN) for every text block of a page, in page order."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    return parser.found


def shared_lines(own: list, other: list) -> set[int]:
    """Positions in ``own`` of one longest common subsequence with ``other``.

    A row of the usual table is held as one integer whose zero bits mark where the length grows.
    """
    places: dict = {}
    for at, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << at
    full = (1 << len(other)) - 1
    row, rows = full, []
    for line in own:
        match = row & places.get(line, 0)
        row = (row + match | row - match) & full
        rows.append(row)
    shared, i, j = set(), len(own), len(other)
    while i and j:
        if rows[i - 1] >> (j - 1) & 1:
            j -= 1
            continue
        i -= 1
        if not i or rows[i - 1] >> (j - 1) & 1:
            shared.add(i)
            j -= 1
    return shared


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) for every page; lines are joined by line feeds, white space in a line is one space.

    A page without article text, also one with null html, gets an empty text.  Pages whose URL
    is null or has no host are neighbours of each other.  A host with one page, or with copies of
    one page only, has nothing to compare with and keeps all lines that the markup leaves open.
    """
    spark = pages.sparkSession
    parsed_path, order_path, shared_path = (scratch_path(spark, name) for name in ("page-lines", "page-order", "shared-lines"))
    address = F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(address, "^[^/?#]*", 0))
    path = F.regexp_extract(address, "^[^/?#]*([^#]*)", 1)
    (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
        .mapInArrow(_parse, f"page_id {pages.schema[id_col].dataType.simpleString()}, url string, host string, path string, "
                            "lines array<string>, states array<int>")
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(parsed_path)
    )
    parsed = spark.read.parquet(parsed_path)
    own = F.filter(F.arrays_zip("lines", "states"), lambda pair: pair["states"] != DROPPED)
    content = F.array_distinct(F.transform(own, lambda pair: F.struct(
        F.xxhash64(pair["lines"]).alias("line"), F.char_length(pair["lines"]).alias("length"))))
    neighbours = _neighbours(parsed.select("host", "path", "row", content.alias("content")), order_path)
    lines = parsed.select("row", "states", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"))
    others = lines.select(F.col("row").alias("neighbour"), F.col("states").alias("other_states"), F.col("hashes").alias("other_hashes"))
    compared = lines.join(neighbours, "row").join(others, "neighbour", "left")
    compared.select("row", "states", "hashes", "other_states", "other_hashes").mapInArrow(
        _difference, "row long, shared array<int>").write.parquet(shared_path)
    shared = F.coalesce("shared", F.array().cast("array<int>"))
    placed = F.transform(F.arrays_zip("lines", "states"), lambda pair, at: F.struct(
        pair["lines"].alias("line"), ((pair["states"] != DROPPED) & ~F.array_contains(shared, at)).alias("stays")))
    text = F.array_join(F.transform(F.filter(placed, lambda line: line["stays"]), lambda line: line["line"]), "\n")
    return parsed.join(spark.read.parquet(shared_path), "row", "left").select(
        F.col("page_id").alias(id_col), F.col("url").alias(url_col), text.alias("text"))


def _neighbours(keys: DataFrame, path: str) -> DataFrame:
    """(row, neighbour): the page with the nearest URL of the same host that is no copy of the page.

    Pages in a row that are copies or near copies of each other, or have the same URL, form a
    run.  A page is compared with the last page before its run or the first one after it.
    Sorted partitions keep a large host spread over many tasks; what a partition cannot see
    comes from the ends of the others.
    """
    spark = keys.sparkSession
    keys.repartitionByRange("host", "path", "row").withColumn("part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    page = F.struct("path", "row")
    within = Window.partitionBy("host", "part").orderBy("path", "row")
    parts = Window.partitionBy("host").orderBy("part")
    last = placed.groupBy("host", "part").agg(F.max(F.struct("path", "row", "content")).alias("last"))
    last = last.select("host", "part", F.lag("last").over(parts).alias("_last"))
    previous = F.coalesce(F.lag(F.struct("path", "row", "content")).over(within), "_last")
    runs = (
        placed.join(last, ["host", "part"]).withColumn("_previous", previous)
        .withColumn("_begins", F.col("_previous").isNotNull() & ~_same_page("_previous"))
        .select("host", "part", "path", "row", F.when(F.col("_begins"), F.struct("_previous.path", "_previous.row")).alias("_before"),
                F.when(F.col("_begins"), page).alias("_begin"))
    )
    runs = store(runs, "page-runs")
    ends = runs.groupBy("host", "part").agg(
        F.max(F.when(F.col("_begin").isNotNull(), F.struct("path", "row", "_before")))["_before"].alias("_before"), F.min("_begin").alias("_begin"))
    earlier, later = parts.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("host").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("host", "part", F.last("_before", True).over(earlier).alias("_part_before"), F.last("_begin", True).over(later).alias("_part_after"))
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("host", "part").orderBy(F.desc("path"), F.desc("row")).rowsBetween(Window.unboundedPreceding, -1)
    found = (
        runs.withColumn("_own_before", F.last("_before", True).over(upto)).withColumn("_own_after", F.last("_begin", True).over(backward))
        .join(ends, ["host", "part"])
        .select("path", "row", F.coalesce("_own_before", "_part_before").alias("before"), F.coalesce("_own_after", "_part_after").alias("after"))
    )
    nearer_after = F.col("before").isNull() | (_common_prefix("path", "after.path") > _common_prefix("path", "before.path"))
    return found.select("row", F.when(nearer_after & F.col("after").isNotNull(), F.col("after.row")).otherwise(F.col("before.row")).alias("neighbour"))


def _same_page(other: str) -> Column:
    """Whether a row and the page in column ``other`` have the same URL or nearly the same content."""
    def characters(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["length"])

    own, theirs = F.col("content"), F.col(f"{other}.content")
    shared = F.array_intersect(own, theirs)
    same_url = (F.col("path") == F.col(f"{other}.path")) & ((F.col("host") != "") | (F.col("path") != ""))
    return same_url | (
        (F.size(shared) >= NEAR_COPY * F.greatest(F.size(own), F.size(theirs)))
        & (characters(shared) >= NEAR_COPY * F.greatest(characters(own), characters(theirs))))


def _common_prefix(left: str, right: str) -> Column:
    """The number of characters with which both texts begin."""
    equal = F.zip_with(F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(equal, False)
    return F.when(differs > 0, differs - 1).otherwise(F.char_length(left))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [page_lines(html.as_py()) for html in batch.column(4)]
        yield pa.RecordBatch.from_arrays([
            *batch.columns[:4], pa.array([[line for line, _ in page] for page in found], pa.list_(pa.string())),
            pa.array([[state for _, state in page] for page in found], pa.list_(pa.int32())),
        ], names=["page_id", "url", "host", "path", "lines", "states"])


def _difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages that share lines with their neighbour, the places of those that markup leaves open."""
    for batch in batches:
        rows, places = [], []
        for row, states, hashes, other_states, other_hashes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            own = [at for at, state in enumerate(states) if state != KEPT]
            other = [h for h, state in zip(other_hashes or [], other_states or [], strict=True) if state != KEPT]
            found = [own[i] for i in sorted(shared_lines([hashes[at] for at in own], other)) if states[own[i]] == OPEN]
            if found:
                rows.append(row)
                places.append(found)
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(places, pa.list_(pa.int32()))], names=["row", "shared"])
