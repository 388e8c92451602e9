"""Decoding the workbooks of a landing folder into book and cell tables.

``decoded_books`` and ``workbook_cells`` give the same shapes as the
archive tables the report jobs read (one row per file version with its
sheet names; one row per stored cell), so decoded folders feed those jobs
directly. Each listed workbook path is decoded once, at its first version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpress.functions import record_id
from gridpress.operators import files as file_ops
from gridpress.operators.versions import with_contents
from gridpress.plans.sheet_reports import write_table
from gridpress.session import fresh_dir
from gridpress.sources.tables import read_table
from gridpress.sources.workbooks import read_workbooks, workbook_cells

BOOK_KEEP = ("book_id", "path", "modificationTime", "length")


def seen_workbook_bytes(files: DataFrame) -> DataFrame:
    """Listed workbook paths at their first version, with id and bytes."""
    first = with_contents(file_ops.seen_workbooks(files), files)
    return first.withColumn("book_id", record_id("modificationTime", "path"))


def decoded_books_frame(files: DataFrame) -> DataFrame:
    """One row per seen workbook: its id, file facts, sheet names, sheets with
    typed cells, and error."""
    decoded = read_workbooks(seen_workbook_bytes(files), keep=BOOK_KEEP)
    return decoded.select(*BOOK_KEEP, "sheet_names", "sheets", "error")


def cells_frame(files: DataFrame) -> DataFrame:
    """Typed cells of every sheet of every seen workbook; a failed file gives
    one row carrying its error."""
    return workbook_cells(seen_workbook_bytes(files), keep=BOOK_KEEP).select(
        "book_id", "path", "sheet", "row", "col", "kind", "text", "num", "ts", "error"
    )


def decode_landing_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets and typed cells of each workbook delivered to the landing folder."""
    return decoded_books_frame(read_table(spark, tables_dir, "landing_files"))


def export_workbook_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Decode every seen workbook of the folder into a written cell table."""
    cells = cells_frame(read_table(spark, tables_dir, "landing_files"))
    return write_table(cells, out or fresh_dir(spark, "workbook-cells"))


def extract_measurements(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Numbers of each workbook's main table, with their column's header and
    row's sample, at the latest version of each path.

    The table has its headers in row 8 from column 3 on. Written under
    ``out``: ``measurements``, which is returned, and ``failures``, the
    files that gave no table with the reason.
    """
    root = out or fresh_dir(spark, "measurements")
    files = file_ops.workbook_files(file_ops.listed_files(read_table(spark, tables_dir, "landing_files")))
    latest = files.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    newest = with_contents(latest, files)
    cells = write_table(workbook_cells(newest, sheet="Database", keep=("path",)), f"{root}/cells")
    table = cells.where((F.col("row") >= 8) & (F.col("col") >= 3))
    failed = cells.where(F.col("error").isNotNull()).select("path", "error")
    no_table = latest.select("path").join(table.select("path").union(failed.select("path")), "path", "left_anti")
    no_table = no_table.withColumn("error", F.lit("no_table: no cell from row 8, column 3 on"))
    failed.union(no_table).write.parquet(f"{root}/failures")
    text = F.when(F.col("kind") == "string", F.col("text"))
    header = F.max(F.when(F.col("row") == 8, text)).over(Window.partitionBy("path", "col"))
    sample = F.max(F.when(F.col("col") == 3, text)).over(Window.partitionBy("path", "row"))
    numbers = table.select(
        "path", "row", "col", header.alias("header"), sample.alias("sample"), F.col("num").alias("value"), "kind"
    )
    numbers = numbers.where((F.col("row") > 8) & F.col("kind").isin("int", "float")).drop("kind")
    return write_table(numbers, f"{root}/measurements")
