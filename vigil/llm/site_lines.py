"""Drop lines that a site repeats on many of its pages, in DataFrame operations only.

A line is boilerplate if the share of the host's pages that hold it exceeds a
ratio and it is repeated at all.  Pages of one host with equal text count once,
so copies of a page do not turn its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# A line goes when over one in 25 of the host's pages hold it.  One page repeats
# nothing, so it takes two, however few pages the host has.
RATIO, LEAST_PAGES = 0.04, 2
# Tags within a line; all others end it.
INLINE_TAG = r"^/?(?i:a|b|i|u|s|em|strong|span|small|sub|sup|code|mark|font)\b"


def html_lines(html: Column) -> Column:
    """The visible text of a page, trimmed, with a line for each block element.

    Scripts go first, as they may hold markup in strings.  The rest is cut at
    each tag, which is much faster than replacing tags in the whole page.
    """
    pieces = F.split(F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>", ""), "<")

    def visible(piece: Column, place: Column) -> Column:
        behind = F.regexp_extract(piece, r"(?s)^[^>]*>(.*)", 1)
        return (F.when(place == 0, piece).when(piece.rlike(r"^(?i:style)\b"), "\n")
                .when(piece.rlike(INLINE_TAG), behind).otherwise(F.concat(F.lit("\n"), behind)))

    text = F.array_join(F.transform(pieces, visible), "")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def _line_keys(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Each host with the hashes of its boilerplate lines, from ``host`` and ``text``.

    A host has at most (mean lines per page / ``ratio``) such lines, so the
    list stays small however many pages the host has.
    """
    texts = pages.filter(F.col("host").isNotNull() & F.col("text").isNotNull())
    held = texts.select("host", F.xxhash64("text").alias("page"), F.explode(_line_keys(F.col("text"))).alias("line"))
    counts = held.distinct().groupBy("host", "line").agg(F.count("*").alias("pages"))
    totals = (texts.select("host", F.xxhash64("text").alias("page")).distinct()
              .groupBy("host").agg(F.count("*").alias("host_pages")))
    return (counts.filter(F.col("pages") >= least_pages).join(totals, "host")
            .filter(F.col("pages") > ratio * F.col("host_pages"))
            .groupBy("host").agg(F.collect_set("line").alias("boilerplate")))


def drop_site_lines(pages: DataFrame, host: Column, text: str = "text", ratio: float = RATIO,
                    least_pages: int = LEAST_PAGES) -> DataFrame:
    """``pages`` with boilerplate lines cut out of ``text``, and ``n_dropped`` lines counted.

    Blank lines stay.  A page with no host or text is left as it is; a page of
    nothing but boilerplate keeps its row with an empty text.
    """
    whole = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns if c != text)).alias("page"),
                         host.alias("host"), F.col(f"`{text}`").alias("text"))
    marked = whole.join(boilerplate(whole, ratio, least_pages), "host", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("boilerplate", F.xxhash64(line)))
    cut = marked.select("page", "text", F.when(F.col("boilerplate").isNotNull(), kept).alias("kept"))
    columns = [F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias(c)
               if c == text else F.col(f"page.`{c}`") for c in pages.columns if c != "n_dropped"]
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.size(lines) - F.size("kept"))
    return cut.select(*columns, dropped.alias("n_dropped"))
