"""Boilerplate removal: drop lines that appear on too large a fraction of a host's pages.

Menus, footers and notices repeat within a site, so frequency is relative to the host's page count
rather than the whole corpus. Only line hashes are counted, using partial aggregation, and page
contents are never grouped by host, so the corpus can be arbitrarily skewed towards one host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescreen.llm.corpus import DOC_KEY, nest_rows, stored, text_or_empty, unnest_rows

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 4


def find_boilerplate_lines(
    pages: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    text_col: str = "text",
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``pages`` and ``share`` for each boilerplate line."""
    host_key = text_or_empty(host).alias("host")
    line_hashes = F.array_distinct(
        F.transform(F.split(text_or_empty(text_col), "\n"), _line_hash)
    )
    frequent_lines = (
        pages.select(host_key, F.explode_outer(line_hashes).alias("line_hash"))
        .dropna()
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    page_counts = stored(
        pages.groupBy(host_key).agg(F.count("*").alias("total")), "host-pages"
    )
    return (
        frequent_lines.join(page_counts, "host")
        .select(
            "host",
            "line_hash",
            "pages",
            (F.col("pages") / F.col("total")).alias("share"),
        )
        .filter(F.col("share") > ratio)
    )


def drop_boilerplate(
    pages: DataFrame,
    host: Column | str,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Strip boilerplate from each row, adding ``n_lines`` (original count) and ``n_lines_removed``.

    A line is removed from all of a host's pages if it appears on more than ``ratio`` of them and on
    at least ``min_pages``; without that minimum, small sites would lose all their text. ``host`` is
    a column name or an expression such as ``urls.extract_host``. Lines are split on line feeds and
    compared after trimming spaces, tabs and carriage returns. Blank lines are always kept.

    Every row counts as a page, including duplicates, and a line is counted once per page. Null and
    empty hosts are treated as one host. A null text stays null, has no lines and counts as a page.
    A page containing only boilerplate becomes empty.
    """
    boilerplate = stored(
        find_boilerplate_lines(pages, host, ratio, min_pages, text_col), "boilerplate"
    )
    keyed_df = nest_rows(pages, id_col, text_col, text_or_empty(host).alias("host"))
    text = F.col("row")[text_col].cast("string")
    lines = F.col("lines")
    lines_to_drop = (
        keyed_df.select(*DOC_KEY, "host", F.split(text, "\n").alias("lines"))
        .select(*DOC_KEY, "host", F.posexplode_outer(lines).alias("line_no", "line"))
        .withColumn("line_hash", _line_hash(F.col("line")))
        .join(boilerplate, ["host", "line_hash"], "semi")
        .groupBy(*DOC_KEY, "host")
        .agg(F.collect_set("line_no").alias("doomed"))
    )
    joined_df = keyed_df.join(lines_to_drop, [*DOC_KEY, "host"], "left").withColumn(
        "lines", F.split(text, "\n")
    )
    keep_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), "doomed"
    )
    cleaned_text = F.array_join(
        F.transform(keep_indices, lambda line_no: lines[line_no]), "\n"
    )
    output_cols = {
        text_col: F.coalesce(cleaned_text, text),
        "n_lines": F.zeroifnull(F.array_size(lines)).cast("bigint"),
        "n_lines_removed": F.zeroifnull(F.array_size("doomed")).cast("bigint"),
    }
    return unnest_rows(joined_df, output_cols)


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, returning null if it is blank."""
    trimmed = F.btrim(line, F.lit(" \t\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))
