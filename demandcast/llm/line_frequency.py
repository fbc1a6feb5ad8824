"""Drop boilerplate lines, judged by how many of a site's pages show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import cut_lineage

#: A table of at most so many line hashes is sent to all tasks; a larger one is joined by site.
BROADCAST_LINES = 1_000_000


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def site_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """For each site, the hashes of lines on more than ``max_ratio`` of its pages, and on ``min_pages`` at least.

    A page counts once for a line, however often the line stands there, and
    pages of a site with equal texts count as one page, so copies alone never
    make their lines boilerplate.  Near copies, whose texts differ, count
    separately.  Lines are compared without outer blanks; blank lines never
    count.  Pages without a site form a site of their own.  A site has at most
    its mean number of lines a page, divided by ``max_ratio``, of such lines.

    ``min_pages`` only guards sites of a few pages, where a single page is
    already a large share; from 20 pages on the default ratio alone decides.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    # Equal texts have equal lines, so the lines can travel in place of the text.
    content = F.xxhash64(text).alias("content")
    distinct = docs.select(F.col(site).alias("site"), content, F.array_distinct(F.transform(lines, _line_hash)).alias("lines")).distinct()
    # Counting by site and line starts in the tasks that hold the pages, so a common line or a large site is no hot key.
    found = distinct.select("site", F.explode("lines").alias("line"))
    pages = docs.select(F.col(site).alias("of_site"), content).distinct().groupBy("of_site").agg(F.count("*").alias("site_pages"))
    counted = found.groupBy("site", "line").agg(F.count("*").alias("pages")).filter(F.col("pages") >= min_pages)
    return (
        counted.join(pages, F.col("site").eqNullSafe(F.col("of_site")))
        .filter(F.col("pages") > F.col("site_pages") * max_ratio)
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.1, min_pages: int = 3, count_as: str | None = None
) -> DataFrame:
    """``docs`` with the boilerplate lines of each page's site taken out of ``text``.

    Columns and rows stay as they are otherwise; ``count_as`` names a further
    column for the number of lines dropped.  A null text stays null, and a
    page of boilerplate alone gets an empty text.
    """
    found = cut_lineage(site_boilerplate(docs, site, text, max_ratio, min_pages).toDF("_boilerplate_site", "_boilerplate_lines"))
    size = found.agg(F.sum(F.size("_boilerplate_lines") + 8)).first()[0] or 0
    known = F.coalesce("_boilerplate_lines", F.array().cast("array<bigint>"))
    lines = F.split(docs[text], "\n")
    kept = F.filter(lines, lambda line: (F.trim(line) == "") | ~F.array_contains(known, _line_hash(line)))
    joined = docs.join(F.broadcast(found) if size <= BROADCAST_LINES else found, docs[site].eqNullSafe(F.col("_boilerplate_site")), "left")
    columns = [F.array_join(kept, "\n").alias(c) if c == text else docs[c] for c in docs.columns]
    if count_as:
        columns.append((F.size(lines) - F.size(kept)).cast("long").alias(count_as))
    return joined.select(*columns)
