"""Report jobs over already-decoded workbooks.

Inputs are a folder holding the ``decoded_books``, ``sheet_cells`` and
``layouts`` tables. Each public function takes ``(spark, tables_dir)`` and
returns a lazy DataFrame; the ``*_frame`` variants take DataFrames so they
compose with other sources (for example cells decoded from a landing
folder).

Plan shape shared by every section job: cells of the chosen sheet are
filtered at the scan, aggregated once per book (partial aggregation first,
only in-layout cells collected), joined to the small set of books that hold
the sheet, and cut and rendered with JVM array functions on that one row
per book.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.functions import column_width
from gridpress.operators import cells as cell_ops
from gridpress.operators import sheets as sheet_ops
from gridpress.operators import tables as table_ops
from gridpress.operators.html import document_body, document_html, first_row_columns, section_markup
from gridpress.operators.layouts import FALLBACK_LAYOUT, Section, load_layout, valid_layouts
from gridpress.operators.pdf import render_pdfs
from gridpress.operators.pdf_text import with_pdf_text, without_space
from gridpress.operators.ranges import is_large, range_positions
from gridpress.operators.sections import cut_sections, explode_positions, explode_sections, in_any_section
from gridpress.operators.suggestions import suggest_layouts as propose_layouts
from gridpress.session import fresh_dir
from gridpress.sources.tables import read_table

DEFAULT_SHEET = "Database"

# The data block of the standard layout, C8:F50.
DATA_BLOCK = (Section(1, "Data section", 8, 50, 3, 6, True),)


def book_sections(
    decoded_books: DataFrame,
    sheet_cells: DataFrame,
    layout: Sequence[Section],
    sheet: str = DEFAULT_SHEET,
    pad_rows: bool = False,
    require_cells: bool = False,
) -> DataFrame:
    """One row per book holding ``sheet``: ``book_id``, ``n_cells``,
    ``last_row`` and ``sections`` cut by ``layout``.

    With ``require_cells`` a book counts if it has a cell on the sheet,
    whatever its list of sheet names says.
    """
    if require_cells:
        books = decoded_books.select("book_id").distinct()
    else:
        books = sheet_ops.books_with_sheet(decoded_books, sheet)
    on_sheet = sheet_cells.where(F.col("sheet") == F.lit(sheet))
    arrays = cell_ops.sheet_cell_arrays(on_sheet, layout)
    joined = books.join(arrays, on="book_id", how="inner" if require_cells else "left")
    return cut_sections(joined, layout, pad_rows=pad_rows)


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "decoded_books"),
        read_table(spark, tables_dir, "sheet_cells"),
        read_table(spark, tables_dir, "layouts"),
    )


# ---------------------------------------------------------------- ranges


def _extents(books: DataFrame, on_sheet: DataFrame, sheet: str, require_cells: bool) -> DataFrame:
    """Workbooks as in ``book_sections``, with their sheet's last row."""
    held = books.select("book_id").distinct() if require_cells else sheet_ops.books_with_sheet(books, sheet)
    last = on_sheet.groupBy("book_id").agg(F.max("row").alias("last_row"))
    return held.join(last, "book_id", "inner" if require_cells else "left")


def section_positions(
    books: DataFrame,
    cells: DataFrame,
    layout: Sequence[Section],
    sheet: str = DEFAULT_SHEET,
    pad_rows: bool = False,
    require_cells: bool = True,
) -> DataFrame:
    """Flat positions of all sections: book_id, ordinal, title, row, col, text.

    Sections up to the size of a report are cut from one row per workbook,
    larger ones row by row; both give the same positions.
    """
    small = [s for s in layout if not is_large(s)]
    found = []
    if small or not layout:
        cut = book_sections(books, cells, small, sheet, pad_rows, require_cells)
        found.append(explode_positions(cut, ["book_id"]))
    on_sheet = cells.where(F.col("sheet") == F.lit(sheet))
    for s in layout:
        if is_large(s):
            positions = range_positions(_extents(books, on_sheet, sheet, require_cells), on_sheet, s, pad_rows)
            found.append(positions.select("book_id", F.lit(s.ordinal).alias("ordinal"), F.lit(s.title).alias("title"), "row", "col", "text"))
    return reduce(DataFrame.unionByName, found)


def extract_range_frame(
    decoded_books: DataFrame,
    sheet_cells: DataFrame,
    section: Section = DATA_BLOCK[0],
    sheet: str = DEFAULT_SHEET,
    pad_rows: bool = False,
) -> DataFrame:
    """Flat positions of one rectangle of any size: book_id, row, col, text."""
    found = section_positions(decoded_books, sheet_cells, (section,), sheet, pad_rows, require_cells=not pad_rows)
    return found.select("book_id", "row", "col", "text")


def extract_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C8:F50 of every book's 'Database' sheet, rows clipped at its last row."""
    books, cells, _ = _tables(spark, tables_dir)
    return extract_range_frame(books, cells)


def extract_range_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """C8:F50 as a full 172-position rectangle for every book with the sheet."""
    books, cells, _ = _tables(spark, tables_dir)
    return extract_range_frame(books, cells, pad_rows=True)


def extract_sections(spark: SparkSession, tables_dir: str, layout: str = "standard_wide") -> DataFrame:
    """All sections of a layout, in order, as flat positions; overlaps repeat."""
    books, cells, layouts = _tables(spark, tables_dir)
    return section_positions(books, cells, load_layout(layouts, layout)).select(
        "book_id", "ordinal", "title", "row", "col", "text"
    )


def fallback_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default 'Data Table' section over A1:E20 as flat positions."""
    books, cells, _ = _tables(spark, tables_dir)
    cut = book_sections(books, cells, FALLBACK_LAYOUT, require_cells=True)
    return explode_positions(cut, ["book_id"]).select("book_id", "row", "col", "text")


def _per_section(cut: DataFrame) -> DataFrame:
    return explode_sections(cut, ["book_id"])


def column_widths(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Per book and section: grid rows, first-row columns and column width."""
    books, cells, layouts = _tables(spark, tables_dir)
    cut = book_sections(books, cells, load_layout(layouts, layout), require_cells=True)
    n_cols = first_row_columns(F.col("s"))
    return _per_section(cut).select(
        "book_id",
        F.col("s.ordinal").alias("ordinal"),
        F.col("s.n_rows").alias("n_rows"),
        n_cols.cast("int").alias("n_cols"),
        column_width(n_cols).alias("width"),
    )


def section_fill(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Per book and section: grid positions, filled ones and blank ones."""
    books, cells, layouts = _tables(spark, tables_dir)
    cut = book_sections(books, cells, load_layout(layouts, layout), require_cells=True)
    texts = F.col("s.texts")
    filled = F.size(F.filter(texts, lambda t: t.isNotNull() & (t != F.lit(""))))
    positions = F.size(texts)
    return _per_section(cut).select(
        "book_id",
        F.col("s.ordinal").alias("ordinal"),
        positions.cast("long").alias("positions"),
        filled.cast("long").alias("filled"),
        (positions - filled).cast("long").alias("blank"),
    )


def uncovered_cells(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Filled cells of the sheet outside every section of the layout."""
    books, cells, layouts = _tables(spark, tables_dir)
    on_sheet = cells.where(F.col("sheet") == F.lit(DEFAULT_SHEET))
    # Repeats are dropped by whole position before the join by book, so that
    # Spark can split the join where one book holds very many cells.
    outside = cell_ops.uncovered_cells(on_sheet, load_layout(layouts, layout))
    return outside.join(books.select("book_id").distinct(), on="book_id", how="left_semi")


# ------------------------------------------------------------------ html


def section_html_frame(cut: DataFrame) -> DataFrame:
    return _per_section(cut).select(
        "book_id", F.col("s.ordinal").alias("ordinal"), section_markup(F.col("s")).alias("html")
    )


def section_html(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Markup of every section of every book with the sheet."""
    books, cells, layouts = _tables(spark, tables_dir)
    return section_html_frame(book_sections(books, cells, load_layout(layouts, layout)))


def empty_sections(spark: SparkSession, tables_dir: str, layout: str = "tail") -> DataFrame:
    """Books whose single-section layout cuts no rows: heading and 'No data'."""
    books, cells, layouts = _tables(spark, tables_dir)
    sections = load_layout(layouts, layout)
    cut = book_sections(books, cells, sections)
    return (
        _per_section(cut)
        .where(F.col("s.n_rows") == 0)
        .select("book_id", section_markup(F.col("s")).alias("html"))
    )


def document_frame(cut: DataFrame) -> DataFrame:
    body = document_body("sections")
    return cut.select("book_id", body.alias("body")).select(
        "book_id", "body", document_html("body").alias("html")
    )


def document_reports(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Each book's whole HTML report: body and styled page."""
    books, cells, layouts = _tables(spark, tables_dir)
    return document_frame(book_sections(books, cells, load_layout(layouts, layout)))


def fallback_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's report body with no layout given (one 'Data Table')."""
    books, cells, _ = _tables(spark, tables_dir)
    cut = book_sections(books, cells, FALLBACK_LAYOUT)
    return cut.select("book_id", document_body("sections").alias("body"))


# --------------------------------------------------------- cells and books


def workbook_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each new delivery of a workbook changed, cell by cell."""
    return cell_ops.version_changes(
        read_table(spark, tables_dir, "decoded_books"), read_table(spark, tables_dir, "sheet_cells")
    )


def cell_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.display_text(read_table(spark, tables_dir, "sheet_cells"))


def cell_kind_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.kind_profile(read_table(spark, tables_dir, "sheet_cells"))


def error_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.error_cells(read_table(spark, tables_dir, "sheet_cells"))


def markup_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.markup_cells(read_table(spark, tables_dir, "sheet_cells"))


def long_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.long_cells(read_table(spark, tables_dir, "sheet_cells"))


def largest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.largest_books(read_table(spark, tables_dir, "sheet_cells"))


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.approx_distinct_texts(read_table(spark, tables_dir, "sheet_cells"))


def sheet_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cell_ops.sheet_extent(read_table(spark, tables_dir, "sheet_cells"))


def list_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_ops.list_sheets(read_table(spark, tables_dir, "decoded_books"))


def select_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_ops.select_sheet(read_table(spark, tables_dir, "decoded_books"), DEFAULT_SHEET)


def detect_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separate tables of every sheet with their bounds, to find a layout
    for irregular sheets."""
    return table_ops.detect_tables(read_table(spark, tables_dir, "sheet_cells"))


def suggest_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A layout per sheet name, proposed from where its tables usually stand."""
    found = write_table(detect_tables(spark, tables_dir), fresh_dir(spark, "tables"))
    return propose_layouts(found)


def near_miss_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_ops.near_miss_sheets(read_table(spark, tables_dir, "decoded_books"), DEFAULT_SHEET)


def latest_book_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_ops.latest_book_versions(read_table(spark, tables_dir, "decoded_books"))


# ------------------------------------------------------------------- pdf


def _standard_cut(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    books, cells, layouts = _tables(spark, tables_dir)
    return book_sections(books, cells, load_layout(layouts, layout))


def render_reports(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Each book's report rendered to PDF bytes in memory, with its page
    count and any renderer failure."""
    rendered = render_pdfs(_standard_cut(spark, tables_dir, layout), keep=["book_id"])
    return rendered.select("book_id", "pdf", "n_pages", F.col("pdf_error").alias("error"))


def pdf_page_counts(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Pages and bytes of each book's PDF report, for monitoring report size."""
    rendered = render_pdfs(_standard_cut(spark, tables_dir, layout), keep=["book_id"])
    return rendered.select("book_id", "n_pages", F.length("pdf").cast("long").alias("pdf_bytes"))


def report_text(spark: SparkSession, tables_dir: str, layout: str = "standard") -> DataFrame:
    """Text of each book's PDF report, read back from the PDF without white space."""
    rendered = render_pdfs(_standard_cut(spark, tables_dir, layout), keep=["book_id"])
    return with_pdf_text(rendered).select("book_id", without_space("text").alias("text"))


# ---------------------------------------------------------- written tables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dedupe_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cell table cleaned to one row per position, written as a table."""
    cleaned = cell_ops.dedupe_cells(read_table(spark, tables_dir, "sheet_cells"))
    return write_table(cleaned, out or fresh_dir(spark, "cells-clean"))


# ----------------------------------------------------------- inventories


def sheet_name_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sheet names decoded workbooks use: per exact name, how many
    books hold it and in how many it is the first sheet. Used to choose a
    run's worksheet name and spot sites that rename it."""
    books = sheet_ops.distinct_books(read_table(spark, tables_dir, "decoded_books"))
    named = books.where(F.col("sheet_names").isNotNull()).select(
        "book_id", F.posexplode("sheet_names").alias("pos", "sheet")
    )
    return named.groupBy("sheet").agg(
        F.count_distinct("book_id").alias("books"),
        F.count_distinct(F.when(F.col("pos") == 0, F.col("book_id"))).alias("first_in"),
    )


def report_size_by_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PDF pages and bytes that each valid layout gives over all reports, to
    size the report stage before switching layouts.

    The cells that any layout needs are collected once per book, and every
    layout is cut from that row. No valid layout gives no rows.
    """
    books, cells, layouts = _tables(spark, tables_dir)
    valid = valid_layouts(layouts)
    if not valid:
        return spark.createDataFrame([], "layout string, reports long, pages long, bytes long")
    on_sheet = cells.where(F.col("sheet") == F.lit(DEFAULT_SHEET))
    arrays = cell_ops.sheet_cell_arrays(on_sheet, [s for layout in valid.values() for s in layout])
    cut = sheet_ops.books_with_sheet(books, DEFAULT_SHEET).join(arrays, on="book_id", how="left")
    for k, layout in enumerate(valid.values()):
        cut = cut_sections(cut, layout, out=f"sections_{k}")
    each = F.array(*[F.struct(F.lit(name).alias("layout"), F.col(f"sections_{k}").alias("sections")) for k, name in enumerate(valid)])
    rendered = render_pdfs(cut.select(F.inline_outer(each)), keep=["layout"])
    sizes = rendered.groupBy("layout").agg(
        F.count("*").alias("reports"), F.sum("n_pages").alias("pages"), F.sum(F.length("pdf")).alias("bytes")
    )
    # a layout also has its row when no book holds the sheet
    names = spark.createDataFrame([(name,) for name in valid], "layout string")
    return names.join(sizes, "layout", "left").fillna(0, ["reports", "pages", "bytes"])


def layout_coverage(spark: SparkSession, tables_dir: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Per valid layout: filled cells of the sheet, how many fall inside some
    section, and that share, so the layout that drops least can be chosen.

    Each layout becomes one conditional count, so the cells are read in a
    single aggregation. Repeats are dropped by position before books are
    chosen, so that Spark can split the join where a book is very large.
    """
    valid = valid_layouts(read_table(spark, tables_dir, "layouts"))
    if not valid:
        return spark.createDataFrame([], "layout string, filled long, covered long, share double")
    books = sheet_ops.books_with_sheet(read_table(spark, tables_dir, "decoded_books"), sheet)
    cells = (
        read_table(spark, tables_dir, "sheet_cells")
        .where((F.col("sheet") == F.lit(sheet)) & F.col("text").isNotNull() & (F.col("text") != F.lit("")))
        .select("book_id", "row", "col")
        .distinct()
        .join(books, on="book_id", how="left_semi")
    )
    counts = cells.agg(
        F.count(F.lit(1)).alias("filled"),
        *[F.count_if(in_any_section(F.col("row"), F.col("col"), layout)).alias(f"c{k}")
          for k, layout in enumerate(valid.values())],
    )
    per_layout = F.array(
        *[F.struct(F.lit(name).alias("layout"), F.col(f"c{k}").alias("covered")) for k, name in enumerate(valid)]
    )
    return counts.select("filled", F.explode(per_layout).alias("l")).select(
        F.col("l.layout").alias("layout"),
        F.col("filled").cast("long").alias("filled"),
        F.col("l.covered").cast("long").alias("covered"),
        F.when(F.col("filled") > 0, F.col("l.covered") / F.col("filled")).alias("share"),
    )
