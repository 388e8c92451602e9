"""Typed facts out of decoded workbooks: information block and main table.

A workbook's sheet starts with an information block, names in column 1 and
values in column 2. Its main table has headers in row 8 from column 3 on.
Each path counts once, at its newest version that holds the sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 18
HEADER_ROW, FIRST_COLUMN = 8, 3

#: Field name in the block, its column in the register, and its type.
FIELDS = (
    ("Experiment ID", "experiment_id", "string"),
    ("Title", "title", "string"),
    ("Project code", "project_code", "string"),
    ("Instrument", "instrument", "string"),
    ("Status", "status", "string"),
    ("Start date", "start_date", "date"),
    ("End date", "end_date", "date"),
    ("Temperature (°C)", "temperature", "double"),
    ("Batch size (kg)", "batch_size", "double"),
    ("Approved", "approved", "boolean"),
)


def newest_books(books: DataFrame, sheet: str) -> DataFrame:
    """Each path's newest version that holds ``sheet``: (path, book_id)."""
    newest = F.max(F.struct("modificationTime", "book_id"))
    held = books.where(F.array_contains("sheet_names", F.lit(sheet)))
    return held.groupBy("path").agg(newest.alias("v")).select("path", F.col("v.book_id").alias("book_id"))


def block_values(cells: DataFrame, names: list[str]) -> DataFrame:
    """Values of named fields: (book_id, name, value); the uppermost row of a
    name counts, and ``value`` is null where no cell stands beside it.

    ``cells`` are those of one sheet per book; repeats are harmless.
    """
    block = cells.where(F.col("row").between(1, BLOCK_ROWS) & F.col("col").isin(1, 2))
    rows = block.groupBy("book_id", "row").agg(
        F.max(F.when(F.col("col") == 1, F.col("text"))).alias("name"),
        F.max(F.when(F.col("col") == 2, F.struct("kind", "text", "num", "ts"))).alias("value"),
    )
    return (
        rows.where(F.col("name").isin(names))
        .groupBy("book_id", "name")
        .agg(F.min(F.struct("row", "value")).alias("first"))
        .select("book_id", "name", F.col("first.value").alias("value"))
    )


def typed_value(value: Column, dtype: str) -> Column:
    """A cell's value as a column's type; other kinds of cells give null."""
    kind = value["kind"]
    return {
        "string": value["text"],
        "date": F.when(kind == "datetime", value["ts"].cast("date")),
        "double": F.when(kind.isin("int", "float"), value["num"]),
        "boolean": F.when(kind == "bool", value["num"] == 1),
    }[dtype]


def experiment_values(books: DataFrame, cells: DataFrame, sheet: str) -> DataFrame:
    """One row per path, with one struct per field of its information block."""
    on_sheet = cells.where(F.col("sheet") == sheet)
    found = block_values(on_sheet, [name for name, *_ in FIELDS])
    per_book = found.groupBy("book_id").agg(
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(column) for name, column, _ in FIELDS]
    )
    return newest_books(books, sheet).join(per_book, "book_id", "left")


def register(values: DataFrame) -> DataFrame:
    """One typed row per experiment."""
    return values.select("path", "book_id", *[typed_value(F.col(c), t).alias(c) for _, c, t in FIELDS])


def misfits(values: DataFrame) -> DataFrame:
    """Values that do not fit their column: (path, field, kind, text)."""
    listed = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(c)["kind"].alias("kind"), F.col(c)["text"].alias("text"), typed_value(F.col(c), t).isNull().alias("lost"))
        for name, c, t in FIELDS
    ])
    return values.select("path", F.inline(listed)).where(F.col("lost") & F.col("text").isNotNull()).drop("lost")


def measured_results(books: DataFrame, cells: DataFrame, sheet: str, header: str = "Result", unit: str = "Unit") -> DataFrame:
    """Numbers below ``header`` in each main table: (path, project, unit, value).

    Of a repeated header the leftmost counts. Only cells of the two columns
    meet by row, so a workbook with very many rows spreads over all tasks.
    """
    on_sheet = cells.where(F.col("sheet") == sheet).select("book_id", "row", "col", "kind", "text", "num", "ts")
    newest = newest_books(books, sheet)
    is_header = (F.col("row") == HEADER_ROW) & (F.col("col") >= FIRST_COLUMN) & F.col("text").isin(header, unit)
    places = on_sheet.where(is_header).groupBy("book_id").agg(
        F.min(F.when(F.col("text") == header, F.col("col"))).alias("value_col"),
        F.min(F.when(F.col("text") == unit, F.col("col"))).alias("unit_col"),
    )
    projects = block_values(on_sheet, ["Project code"]).select("book_id", F.col("value.text").alias("project"))
    tables = newest.join(places.where("value_col is not null"), "book_id").join(projects, "book_id", "left")
    below = on_sheet.where((F.col("row") > HEADER_ROW) & (F.col("col") >= FIRST_COLUMN)).drop("ts")
    number = F.when(F.col("kind").isin("int", "float") & ~F.isnan("num"), F.col("num"))
    lines = (
        below.join(tables, "book_id")
        .where((F.col("col") == F.col("value_col")) | (F.col("col") == F.col("unit_col")))
        .groupBy("path", "project", "book_id", "row")
        .agg(
            F.max(F.when(F.col("col") == F.col("value_col"), number)).alias("value"),
            F.max(F.when(F.col("col") == F.col("unit_col"), F.col("text"))).alias("unit"),
        )
    )
    return lines.where(F.col("value").isNotNull()).select("path", "project", "unit", "value")
