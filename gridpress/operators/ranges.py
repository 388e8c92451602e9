"""Positions of very large ranges, as rows instead of one grid per workbook.

A range may span a whole sheet, 17 billion positions. Its cells are gathered
per row of the sheet, and only rows that hold some are laid out; the others
are plain sequences of blank positions. No task holds more than a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpress.operators.layouts import Section, check_layout
from gridpress.operators.sections import cut_sections, explode_positions

#: Sections of more positions are laid out row by row.
LARGE = 1 << 20


def is_large(section: Section) -> bool:
    return (section.max_row - section.min_row + 1) * section.n_cols > LARGE


def range_positions(extents: DataFrame, cells: DataFrame, section: Section, pad_rows: bool = False) -> DataFrame:
    """Flat positions of one rectangle per workbook: book_id, row, col, text.

    ``extents`` has one row per workbook, book_id and last_row, ``cells`` the
    cells of one sheet per workbook. Rows run to the sheet's last row, or to
    the section's with ``pad_rows``; a null last row has no rows before that.
    """
    (section,) = check_layout((section,))
    end = F.lit(section.max_row) if pad_rows else F.least(F.lit(section.max_row), F.coalesce("last_row", F.lit(0)))
    rows = F.when(end >= section.min_row, F.sequence(F.lit(section.min_row), end))
    inside = F.col("row").between(section.min_row, section.max_row) & F.col("col").between(section.min_col, section.max_col)
    filled = cells.where(inside).groupBy("book_id", "row").agg(
        F.collect_set(F.struct(F.lit(1).alias("row"), "col", "text")).alias("cells")
    )
    lines = extents.select("book_id", F.explode(rows).alias("row")).join(filled, ["book_id", "row"], "left")
    blank = lines.where(F.col("cells").isNull()).select(
        "book_id", "row", F.explode(F.sequence(F.lit(section.min_col), F.lit(section.max_col))).alias("col"), F.lit(None).cast("string").alias("text")
    )
    one_row = Section(1, section.title, 1, 1, section.min_col, section.max_col)
    cut = cut_sections(
        lines.where(F.col("cells").isNotNull()).withColumnRenamed("row", "sheet_row").withColumn("last_row", F.lit(1)), (one_row,)
    )
    laid_out = explode_positions(cut, ["book_id", "sheet_row"])
    return blank.union(laid_out.select("book_id", F.col("sheet_row").alias("row"), "col", "text"))
