"""The main text of web pages, found by comparing each with its neighbours on the site.

Pages of one host with nearly the same address are mostly made from one template, so
lines that they share are the template's, not the article's. Pages are put in order of
host and path, each is aligned with the pages before and after it by a longest common
subsequence of lines, and lines common to all of them go. The order is cut into ranges,
so one large host is spread over many tasks. Only hashes of lines are moved for this.

Markup helps where a template says what it holds: menus, adverts and the like go by
their elements, and text inside an article element stays even if a neighbour quotes it.
"""

from __future__ import annotations

from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.markup import ARTICLE, LOOSE, page_lines
from starmart.session import shared_dir


def common_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in `own` of a longest common subsequence with `other`.

    Each line of `own` updates a row of bits, one for each line of `other`, at once. Every
    so many rows one is kept, and those between are made again on the way back, so memory
    grows with the length of a page times the root of its neighbour's.
    """
    bits: dict[int, int] = {}
    for j, line in enumerate(other):
        bits[line] = bits.get(line, 0) | 1 << j
    rows = [i for i, line in enumerate(own) if line in bits]
    full = (1 << len(other)) - 1

    def step(row: int, i: int) -> int:
        hits = row & bits[own[i]]
        return ((row + hits) | (row - hits)) & full

    width = isqrt(len(rows)) + 1
    kept, row = [], full
    for n, i in enumerate(rows):
        if n % width == 0:
            kept.append(row)
        row = step(row, i)

    found: set[int] = set()
    j = len(other)
    for block in range(len(kept) - 1, -1, -1):
        here = rows[block * width : (block + 1) * width]
        states = [kept[block]]
        for i in here:
            states.append(step(states[-1], i))
        # A cleared bit is where the subsequence grows; the row that cleared it is its match.
        n = len(here)
        while n and j:
            if states[n] >> (j - 1) & 1:
                j -= 1
            else:
                n -= 1
                if states[n] >> (j - 1) & 1:
                    found.add(here[n])
                    j -= 1
    return found


def _lines(html: Column) -> Column:
    """The page's lines as structs of text and place; null counts as an empty page."""

    def read(pages: pa.Array) -> pa.Array:
        texts, places, ends = [], [], [0]
        for page in pages:
            lines, at = page_lines(page.as_py() or "")
            texts += lines
            places += at
            ends.append(len(texts))
        lines = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(places, pa.int32())], ["text", "place"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)

    return F.arrow_udf(read, "array<struct<text:string,place:int>>")(html)


def _shared(own: Column, before: Column, after: Column) -> Column:
    """For each of a page's lines, whether all neighbours that it has share it in place."""

    def compare(own: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
        out = []
        for lines, *others in zip(own.to_pylist(), before.to_pylist(), after.to_pylist(), strict=True):
            common = [common_lines(lines, other) for other in others if other is not None]
            in_all = set.intersection(*common) if common else set()
            out.append([i in in_all for i in range(len(lines))])
        return pa.array(out, pa.list_(pa.bool_()))

    return F.arrow_udf(compare, "array<boolean>")(own, before, after)


def _address(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query, fragment, closing slash or file ending."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.regexp_replace(F.coalesce(path, F.lit("")), r"(?:/|\.[A-Za-z0-9]{1,5})$", "")


def template_lines(outlines: DataFrame) -> DataFrame:
    """(host, content, shared): which lines of each page its neighbours share, true or false for each.

    `outlines` has host, path and `lines`, an array of line hashes; `content` is their hash.
    Pages of equal lines are one, at the first of their paths, so that a copy is
    never taken for a neighbour.
    """
    order = ["host", "path", "content"]
    pages = (
        outlines.where((F.col("host") != "") & (F.size("lines") > 0))
        .groupBy("host", F.xxhash64("lines").alias("content"))
        .agg(F.min("path").alias("path"), F.first("lines").alias("lines"))
        .repartitionByRange(*order)
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    # One row per range: each range also gets the page before its first and after its last.
    page = F.struct(*order, "lines")
    ends = pages.groupBy("range").agg(F.min_by(page, F.struct(*order)).alias("first"), F.max_by(page, F.struct(*order)).alias("last"))
    ranges = Window.orderBy("range")
    guests = (
        ends.select("range", F.array(F.lag("last").over(ranges), F.lead("first").over(ranges)).alias("beside"))
        .select("range", F.explode("beside").alias("page"))
        .where(F.col("page").isNotNull())
        .select("page.*", "range", F.lit(True).alias("guest"))
    )
    within = Window.partitionBy("range").orderBy(*order)
    beside = lambda moved: F.when(moved("host").over(within) == F.col("host"), moved("lines").over(within))
    return (
        pages.withColumn("guest", F.lit(False))
        .unionByName(guests)
        .withColumns({"before": beside(F.lag), "after": beside(F.lead)})
        .where(~F.col("guest"))
        .select("host", "content", _shared(F.col("lines"), F.col("before"), F.col("after")).alias("shared"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """`pages` without `html`, with `text`: the article of each page, one block a line.

    A page with text in an article or main element has that as its text; any other has all
    lines that neither markup nor its neighbours mark as boilerplate. A page alone on its
    host, or without a host in its url, is judged by markup only. Null and empty pages have
    an empty text, repeated rows each have theirs, and an existing column `text` is replaced.
    """
    shared_dir(pages.sparkSession)
    host, path = _address(F.col("url"))
    read = pages.select(host.alias("host"), path.alias("path"), _lines(F.col("html")).alias("_lines"))
    hashes = lambda lines: F.transform(lines, lambda line: F.xxhash64(line["text"]))
    template = template_lines(read.select("host", "path", hashes(F.col("_lines")).alias("lines")))
    template = template.where(F.exists("shared", lambda s: s)).select(
        F.col("host").alias("_host"), F.col("content").alias("_content"), F.col("shared").alias("_shared")
    )
    own = [c for c in pages.columns if c not in ("html", "text")]
    inside = lambda line: line["place"] == ARTICLE
    lines = F.when(F.exists("_lines", inside), F.filter("_lines", inside)).otherwise(
        F.filter("_lines", lambda line, i: (line["place"] == LOOSE) & ~F.coalesce(F.get("_shared", i), F.lit(False)))
    )
    return (
        pages.select(*own, host.alias("_host"), _lines(F.col("html")).alias("_lines"))
        .withColumn("_content", F.xxhash64(hashes(F.col("_lines"))))
        .join(template, ["_host", "_content"], "left")
        .select(*own, F.array_join(F.transform(lines, lambda line: line["text"]), "\n").alias("text"))
    )
