"""Operators over the table of decoded workbooks (one row per file version).

Columns: ``book_id`` (the ledger's record id), ``path``,
``modificationTime``, ``length``, ``sheet_names`` (workbook order; null
when decoding failed) and ``error``. Rows sharing a ``book_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_books(books: DataFrame) -> DataFrame:
    return books.dropDuplicates(["book_id"])


def books_with_sheet(books: DataFrame, sheet: str) -> DataFrame:
    """Distinct book ids whose sheet names hold exactly ``sheet``."""
    return (
        books.where(F.array_contains(F.col("sheet_names"), F.lit(sheet)))
        .select("book_id")
        .distinct()
    )


def list_sheets(books: DataFrame) -> DataFrame:
    """Every decoded workbook's sheet names with their 1-based position."""
    return (
        distinct_books(books)
        .where(F.col("sheet_names").isNotNull())
        .select("book_id", F.posexplode("sheet_names").alias("pos", "sheet"))
        .select("book_id", (F.col("pos") + 1).cast("int").alias("position"), "sheet")
    )


def select_sheet(books: DataFrame, sheet: str) -> DataFrame:
    """Pick a sheet by exact name, or explain which sheets the book has."""
    names = F.col("sheet_names")
    pos = F.array_position(names, F.lit(sheet)).cast("int")
    found = F.coalesce(pos > 0, F.lit(False))
    error = (
        F.when(found, F.lit(None).cast("string"))
        .when(names.isNull(), F.col("error"))
        .otherwise(
            F.concat(
                F.lit(f"sheet_not_found: {sheet}; available: "),
                F.array_join(names, ", "),
            )
        )
    )
    return distinct_books(books).select(
        "book_id",
        found.alias("found"),
        F.when(found, pos).alias("position"),
        error.alias("error"),
    )


def near_miss_sheets(books: DataFrame, sheet: str) -> DataFrame:
    """Books missing ``sheet`` exactly but holding it up to case and
    surrounding white space; ``candidates`` in workbook order."""
    target = sheet.strip().lower()
    names = F.col("sheet_names")
    candidates = F.filter(
        names, lambda n: F.lower(F.regexp_replace(n, r"^\s+|\s+$", "")) == F.lit(target)
    )
    return (
        distinct_books(books)
        .where(names.isNotNull() & ~F.array_contains(names, F.lit(sheet)))
        .select("book_id", candidates.alias("candidates"))
        .where(F.size("candidates") > 0)
    )


def latest_book_versions(books: DataFrame) -> DataFrame:
    """Per path: how many versions, and the newest one with its error.

    Ties at the newest time go to the smallest book_id. Everything is a
    partial aggregate keyed by path, so a path delivered very many times is
    pre-aggregated in each task rather than collected in one.
    """
    newest_then_smallest = F.struct(
        (-F.unix_micros("modificationTime")).alias("neg_time"), F.col("book_id")
    )
    latest = F.min_by(
        F.struct("book_id", "modificationTime", "error"), newest_then_smallest
    )
    return (
        books.groupBy("path")
        .agg(F.count_distinct("book_id").alias("versions"), latest.alias("latest"))
        .select(
            "path",
            "versions",
            F.col("latest.modificationTime").alias("latest_time"),
            F.col("latest.book_id").alias("latest_book_id"),
            F.col("latest.error").alias("latest_error"),
        )
    )
