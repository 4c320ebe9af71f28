"""Per-site line deduplication: lines that appear on a large fraction of a site's pages are treated as boilerplate.

Uses only built-in SQL functions. Only line hashes are counted and each text is shuffled at most once, so neither a
dominant site nor a line that appears on every page skews the load onto one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.corpus import deduplicate_by_key
from hirelens.operators.joins import lookup_join
from hirelens.sources import materialize

BOILERPLATE_RATIO = 0.01
MIN_PAGES = 3

WHITESPACE = " \t\v\f\r"


def drop_boilerplate_lines(
    rows: DataFrame,
    site: Column | str = "source",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Drop lines that appear on more than ``ratio`` of a site's pages and on at least ``min_pages`` of them.

    Returns one row per document with ``doc_id``, ``site``, the remaining ``text``, ``n_lines``, ``n_removed``, and all
    input columns in the ``original`` struct.

    Lines are split on line feeds and compared by 64-bit hash after trimming whitespace. A line repeated within a page
    counts once, but every occurrence is removed. Blank lines are kept. With ``copies_count_once``, a site's pages with
    identical text count as one page, so a heavily duplicated article is not mistaken for boilerplate.

    Pages with a null site are grouped as one site. A null or empty text counts as a page with no lines and is returned
    unchanged. Rows with a null ID are dropped, rows are deduplicated by ID, and empty input gives an empty result.
    """
    site = F.col(site) if isinstance(site, str) else site
    pages = deduplicate_by_key(rows).select(
        "doc_id", site.alias("site"), F.struct("*").alias("original")
    )
    text = F.col("original.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())

    page_key = F.xxhash64(text) if copies_count_once else F.col("doc_id")
    hashed_pages = pages.select(
        "doc_id",
        "site",
        page_key.alias("page"),
        F.transform(lines, _line_key).alias("keys"),
    )
    hashed_pages = materialize(hashed_pages)
    boilerplate = materialize(
        _find_frequent_lines(hashed_pages, ratio, min_pages, copies_count_once)
    )
    line_positions = hashed_pages.select(
        "doc_id", "site", F.posexplode("keys").alias("place", "key")
    )
    removals = lookup_join(
        line_positions, boilerplate, ["site", "key"], "semi"
    ).groupBy("doc_id")
    removals = materialize(removals.agg(F.collect_list("place").alias("removed")))

    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), place -> lines[place])"
    )
    pages_with_removals = lookup_join(pages, removals, ["doc_id"], "left").withColumn(
        "lines", lines
    )
    return pages_with_removals.select(
        "doc_id",
        "site",
        F.when(F.col("removed").isNull(), text)
        .otherwise(F.array_join(remaining_lines, "\n"))
        .alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("bigint").alias("n_removed"),
        "original",
    )


def _line_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = F.btrim(line, F.lit(WHITESPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _find_frequent_lines(
    hashed_pages: DataFrame, ratio: float, min_pages: int, deduplicate_pages: bool
) -> DataFrame:
    """Return the ``site`` and ``key`` of every boilerplate line."""
    page_count = F.count_distinct("page") if deduplicate_pages else F.count("*")
    site_totals = materialize(
        hashed_pages.groupBy("site").agg(page_count.alias("site_pages"))
    )
    lines = hashed_pages.select(
        "site", "page", F.explode(F.array_distinct("keys")).alias("key")
    ).where("key IS NOT NULL")
    line_counts = (
        lines.groupBy("site", "key")
        .agg(page_count.alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    frequencies = lookup_join(materialize(line_counts), site_totals, ["site"])
    return frequencies.where(F.col("pages") / F.col("site_pages") > ratio).select(
        "site", "key"
    )
