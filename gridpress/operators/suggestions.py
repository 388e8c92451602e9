"""Proposing a report layout from where the tables of many sheets stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.operators.quantiles import exact_quantiles


def suggest_layouts(tables: DataFrame, least_share: float = 0.2, covers: float = 0.95) -> DataFrame:
    """One layout per sheet name, from the tables found on sheets of that name.

    ``tables`` is the result of ``detect_tables``. A section is proposed for
    each top left corner at which at least ``least_share`` of the workbooks
    have a table of two cells or more; it is just large enough for the share
    ``covers`` of them, in rows and in columns. Returns the columns of a
    layouts table (the title names the corner, each section starts a new
    page but the first) and ``books``, how many workbooks have that table.
    """
    corner = ["sheet", "min_row", "min_col"]
    sheets = tables.groupBy("sheet", "book_id").count().groupBy("sheet").agg(F.count("*").alias("all_books"))
    # tables that share a corner are told apart by their size only; the larger counts
    largest = tables.where("cells > 1").groupBy(*corner, "book_id").agg(F.max("max_row").alias("max_row"), F.max("max_col").alias("max_col"))
    rows = exact_quantiles(largest, corner, "max_row", {"last_row": covers}).select(*corner, F.col("rows").alias("books"), "last_row")
    columns = exact_quantiles(largest, corner, "max_col", {"last_col": covers}).select(*corner, "last_col")
    common = rows.join(columns, corner).join(sheets, "sheet").where(F.col("books") >= F.col("all_books") * least_share)
    order = Window.partitionBy("sheet").orderBy("min_row", "min_col")
    return common.select(
        F.col("sheet").alias("layout"),
        F.row_number().over(order).alias("ordinal"),
        F.format_string("Table at row %d, column %d", "min_row", "min_col").alias("title"),
        "min_row",
        F.col("last_row").alias("max_row"),
        "min_col",
        F.col("last_col").alias("max_col"),
        (F.row_number().over(order) > 1).alias("page_break"),
        "books",
    )
