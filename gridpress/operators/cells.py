"""Operators over a flat table of decoded cells.

The cell table has one row per stored cell: ``book_id``, ``sheet``,
``row``, ``col`` (1-based), ``kind``, ``text``, ``num`` and ``ts``.
Replayed decodes can repeat rows; such rows are exact copies, so a
position ``(book_id, sheet, row, col)`` identifies a cell.

All operators here are declarative DataFrame plans. Aggregations keyed by
book use Spark's map-side partial aggregation, so a single huge workbook
is pre-aggregated in every task before its rows meet in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.functions import cell_text, escape_markup
from gridpress.operators.layouts import Section
from gridpress.operators.sections import in_any_section

POSITION = ("book_id", "sheet", "row", "col")
CELL_COLUMNS = ("book_id", "sheet", "row", "col", "kind", "text", "num", "ts")


def dedupe_cells(cells: DataFrame) -> DataFrame:
    """One row per sheet position; sheet names compare exactly."""
    return cells.dropDuplicates(list(POSITION)).select(*CELL_COLUMNS)


def display_text(cells: DataFrame) -> DataFrame:
    """The text a report prints for every stored cell."""
    return dedupe_cells(cells).select(*POSITION, cell_text("text").alias("display"))


def kind_profile(cells: DataFrame) -> DataFrame:
    """Per kind: cells, workbooks holding such a cell, null and empty texts."""
    flags = cells.select(
        *POSITION, "kind", F.col("text").isNull().alias("null_text"), (F.col("text") == F.lit("")).alias("empty_text")
    )
    return (
        flags.dropDuplicates(list(POSITION))
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_distinct("book_id").alias("books"),
            F.count_if("null_text").alias("null_text"),
            F.count_if("empty_text").alias("empty_text"),
        )
    )


def error_cells(cells: DataFrame) -> DataFrame:
    """Spreadsheet error values (such as '#DIV/0!') that would print into reports."""
    return (
        cells.where(F.col("kind") == F.lit("error"))
        .dropDuplicates(list(POSITION))
        .select(*POSITION, F.col("text").alias("code"))
    )


def markup_cells(cells: DataFrame) -> DataFrame:
    """Cells whose text holds '<', '>' or '&', with the escaped text."""
    t = F.col("text")
    has_markup = t.contains("<") | t.contains(">") | t.contains("&")
    return (
        cells.where(has_markup)
        .dropDuplicates(list(POSITION))
        .select(*POSITION, "text", escape_markup(t).alias("escaped"))
    )


def long_cells(cells: DataFrame, min_chars: int = 1000) -> DataFrame:
    """Cells whose text is longer than ``min_chars`` code points."""
    n = F.char_length("text")
    return (
        cells.where(n > F.lit(min_chars))
        .dropDuplicates(list(POSITION))
        .select(*POSITION, n.cast("int").alias("n_chars"))
    )


def book_sizes(cells: DataFrame) -> DataFrame:
    """Per workbook: distinct positions over all sheets and sheets with cells."""
    return (
        cells.select(*POSITION)
        .distinct()
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_distinct("sheet").alias("sheets"),
        )
    )


def largest_books(cells: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` workbooks by cell count, ties by book_id, ranked 1..n.

    The per-book counts are pre-aggregated; only the final top-n runs as a
    global ordering, which Spark plans as a bounded TakeOrdered per task.
    """
    sizes = book_sizes(cells)
    top = sizes.orderBy(F.col("cells").desc(), F.col("book_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("cells").desc(), F.col("book_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "book_id", "cells", "sheets")


def approx_distinct_texts(cells: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null texts per workbook.

    The sketch is a fixed-size buffer per book, so the estimate costs the
    same whether a book holds ten cells or ten million.
    """
    return cells.groupBy("book_id").agg(
        F.approx_count_distinct("text", rsd).cast("long").alias("distinct_texts")
    )


def sheet_extent(cells: DataFrame) -> DataFrame:
    """Per (book, sheet): last row and column, stored and filled positions."""
    filled = F.col("text").isNotNull() & (F.col("text") != F.lit(""))
    return (
        dedupe_cells(cells)
        .groupBy("book_id", "sheet")
        .agg(
            F.max("row").alias("last_row"),
            F.max("col").alias("last_col"),
            F.count(F.lit(1)).alias("cells"),
            F.count_if(filled).alias("filled"),
        )
    )


def uncovered_cells(cells: DataFrame, layout: Sequence[Section]) -> DataFrame:
    """Filled cells that lie outside every section rectangle of a layout."""
    filled = F.col("text").isNotNull() & (F.col("text") != F.lit(""))
    outside = ~in_any_section(F.col("row"), F.col("col"), layout)
    return (
        cells.where(filled & outside)
        .dropDuplicates(["book_id", "row", "col"])
        .select("book_id", "row", "col", "text")
    )


def sheet_cell_arrays(
    cells: DataFrame, layout: Sequence[Section], key: str = "book_id"
) -> DataFrame:
    """One row per workbook with cells: ``n_cells``, ``last_row`` and ``cells``.

    ``cells`` collects only the (row, col, text) of cells inside some section
    rectangle, so its size is bounded by the layout; ``last_row`` and
    ``n_cells`` cover the whole sheet. One shuffle keyed by ``key``, with
    partial aggregation before it.
    """
    inside = in_any_section(F.col("row"), F.col("col"), layout)
    return cells.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.max("row").alias("last_row"),
        F.collect_list(
            F.when(inside, F.struct(F.col("row"), F.col("col"), F.col("text")))
        ).alias("cells"),
    )


def version_changes(books: DataFrame, cells: DataFrame) -> DataFrame:
    """Cells that differ between each decoded version of a path and the one before.

    Both versions' cells are brought together by position, so a workbook
    with very many cells spreads over all tasks. ``change`` is added,
    removed or changed; only the printed text is compared.
    """
    order = Window.partitionBy("path").orderBy("modificationTime", "book_id")
    versions = books.where(F.col("sheet_names").isNotNull()).select("path", "modificationTime", "book_id").distinct()
    pairs = versions.select("path", F.lag("book_id").over(order).alias("old_book_id"), F.col("book_id").alias("new_book_id"))
    sides = pairs.where(F.col("old_book_id").isNotNull()).select(
        "*", F.posexplode(F.array("old_book_id", "new_book_id")).alias("new", "book_id")
    )
    position = ("path", "old_book_id", "new_book_id", "sheet", "row", "col")
    text = {side: F.max(F.when(F.col("new") == side, F.col("text"))) for side in (0, 1)}
    both = (
        sides.join(cells.select("book_id", "sheet", "row", "col", "text"), on="book_id")
        .groupBy(*position)
        .agg(F.min("new").alias("first"), F.max("new").alias("last"), text[0].alias("old_text"), text[1].alias("new_text"))
    )
    change = (
        F.when(F.col("first") == 1, "added")
        .when(F.col("last") == 0, "removed")
        .when(~F.col("old_text").eqNullSafe(F.col("new_text")), "changed")
    )
    return both.select(*position, change.alias("change"), "old_text", "new_text").where("change is not null")
