"""Removing the lines that a site repeats on many of its pages, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventloom.operators.joins import lookup_join
from eventloom.sources.scratch import materialize

PADDING = " \t\r"


def extract_host(url: Column | str) -> Column:
    """The host of a URL in lower case and without `www.`; null if it has none."""
    host = regexp_extract(
        lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]*)", 1
    )
    return nullif(regexp_replace(host, r"^www\.|\.?(:\d*)?$", ""), lit(""))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(PADDING))


def _line_hashes(text: Column) -> Column:
    filled = array_remove(transform(split(text, "\n"), _trim_line), "")
    return sort_array(array_distinct(transform(filled, lambda line: xxhash64(line))))


def _find_frequent_lines(
    pages: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """Per host, the sorted hashes of its boilerplate lines and the strides to search them by.

    A host has fewer such lines than its average page has lines, divided by `max_share`.
    """
    # A null among the lines of each page makes the same aggregate count the host's pages too.
    page_mark = array(lit(None).cast("long"))
    lines = _line_hashes(coalesce("text", lit("")))
    counts = materialize(
        pages.select("host", lines.alias("lines"))
        .distinct()
        .select("host", explode(concat("lines", page_mark)).alias("line"))
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages),
        "line-counts",
    )
    totals = counts.where(col("line").isNull()).select(
        "host", col("pages").alias("total")
    )
    exponents = sequence(floor(log2(size("frequent"))), lit(0))
    return (
        lookup_join(counts.where(col("line").isNotNull()), totals, "host")
        .where(col("pages") / col("total") > max_share)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("frequent"))
        .withColumn(
            "strides", transform(exponents, lambda power: F.pow(2, power).cast("int"))
        )
    )


def _is_frequent(line: Column) -> Column:
    """Binary search in the host's list, so that long pages and long lists cost no square."""
    wanted = xxhash64(_trim_line(line))

    def advance(place: Column, stride: Column) -> Column:
        return when(
            get("frequent", place + stride) <= wanted, place + stride
        ).otherwise(place)

    return get("frequent", aggregate("strides", lit(0), advance)).eqNullSafe(wanted)


def drop_boilerplate(
    docs: DataFrame,
    host: Column,
    max_share: float = 0.02,
    min_pages: int = 4,
    text_column: str = "text",
) -> DataFrame:
    """Remove from each text the lines that more than `max_share` of its host's pages hold.

    Every row comes back, with the cleaned text and `lines_dropped`, which replaces a column of
    that name. A line must also be on `min_pages` pages, or a small site would lose everything.

    Lines end at line feeds and are compared without the spaces, tabs and carriage returns around
    them. Blank lines stay. A line counts once per page. Pages of a host that have the same lines
    count as one page, so that copies of an article, or repeated rows, do not erase it. Rows
    without a host form one site, and a null text stays null.

    Only hashes are shuffled to count lines. The texts stay in place if the result measures small
    enough to broadcast, and otherwise go through a join in which large hosts are salted.
    """
    pages = docs.select(
        xxhash64(host).alias("host"),
        col(text_column).alias("text"),
        struct("*").alias("row"),
    )
    frequent = materialize(
        _find_frequent_lines(pages, max_share, min_pages), "boilerplate"
    )
    dropped = size("lines") - size("kept")
    cleaned = (
        col("row")
        .withField(text_column, array_join("kept", "\n"))
        .withField("lines_dropped", coalesce(dropped, lit(0)).cast("long"))
    )
    return (
        lookup_join(pages.drop("text"), frequent, "host")
        .withColumn("lines", split(col("row")[text_column], "\n"))
        .withColumn("kept", F.filter("lines", lambda line: ~_is_frequent(line)))
        .select(cleaned.alias("row"))
        .select("row.*")
    )
