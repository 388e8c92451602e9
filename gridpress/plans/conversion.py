"""The conversion chain: workbook bytes to sections, HTML, PDF and files.

Every step keeps one row per input file, so the chain has no shuffle and
works the same on a batch DataFrame and on a stream:

1. decode only the chosen sheet, only cells inside the layout's bounding
   box (``read_workbooks``, Python, streaming XML);
2. pick the sheet and record a miss as an error (JVM);
3. cut the layout's sections and assemble the HTML (JVM);
4. render the PDF (Python, ``render_pdfs``) and write each file atomically
   (Python, ``write_files``).

A bad file becomes an ``error`` on its own row; with ``on_error="fail"``
the first error instead fails the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpress.functions import output_path, record_id
from gridpress.operators.layouts import LayoutError, Section, check_layout
from gridpress.operators.pdf import render_pdfs
from gridpress.operators.ranges import LARGE
from gridpress.operators.sections import cut_sections, section_rows
from gridpress.sinks.files import Mount, publish_files, write_files
from gridpress.sources.workbooks import chosen_sheet, read_workbooks

FILE_KEEP = ("path", "modificationTime", "length")


def layout_bbox(layout: Sequence[Section]) -> tuple[int, int, int, int]:
    """Smallest rectangle (min_row, max_row, min_col, max_col) covering a
    layout; an empty layout covers nothing."""
    if not layout:
        return (1, 0, 1, 0)
    return (
        min(s.min_row for s in layout),
        max(s.max_row for s in layout),
        min(s.min_col for s in layout),
        max(s.max_col for s in layout),
    )


def workbook_sections(
    files: DataFrame,
    layout: Sequence[Section],
    sheet: str = "Database",
    keep: Sequence[str] = FILE_KEEP,
    pad_rows: bool = False,
    content: str = "content",
) -> DataFrame:
    """Decode each file's ``sheet`` and cut ``layout`` from it.

    Output columns: ``keep``, ``sheet_names``, ``last_row``, ``n_cells``,
    ``cells`` (the in-layout cells), ``error`` and ``sections``. A file
    without the sheet or that fails to decode has an ``error`` and
    sections cut from no cells. So has one whose sections would hold more
    than ``LARGE`` positions, as when a layout spans whole columns and one
    stray cell stands in the sheet's last row. With ``pad_rows`` every file
    would have them, so such a layout is refused.
    """
    layout = check_layout(layout)
    if pad_rows and sum((s.max_row - s.min_row + 1) * s.n_cols for s in layout) > LARGE:
        raise LayoutError(f"padded sections hold more than {LARGE} positions")
    decoded = read_workbooks(files, sheet=sheet, bbox=layout_bbox(layout), keep=keep, content=content)
    chosen = chosen_sheet(decoded, sheet)
    positions = sum((section_rows(s, F.col("last_row"), pad_rows).cast("long") * s.n_cols for s in layout), F.lit(0))
    too_large = F.when(positions > LARGE, F.concat(F.lit("render_failed: the report would have "), positions.cast("string"), F.lit(" cells")))
    chosen = chosen.withColumn("error", F.coalesce("error", too_large))
    rows = F.when(too_large.isNull(), F.col("last_row"))
    return cut_sections(chosen.withColumn("_rows", rows), layout, last_row="_rows", pad_rows=pad_rows).drop("_rows")


def with_destination(df: DataFrame, dest_folder: str, naming: str = "stem") -> DataFrame:
    """Add ``dest_path``: the folder, the file's stem and '.pdf'.

    ``naming="id"`` appends the record id so names cannot collide.
    """
    dest = output_path("path", dest_folder)
    if naming == "id":
        dest = F.concat(F.regexp_replace(dest, r"\.pdf$", ""), F.lit("-"), F.col("id"), F.lit(".pdf"))
    elif naming != "stem":
        raise ValueError("naming must be 'stem' or 'id'")
    return df.withColumn("dest_path", dest)


def fail_on_error(df: DataFrame, error: str = "error") -> DataFrame:
    """Raise inside the query on the first row carrying an error."""
    return df.withColumn(
        error,
        F.when(F.col(error).isNotNull(), F.raise_error(F.concat(F.lit("conversion failed: "), F.col(error)))).otherwise(
            F.col(error)
        ),
    )


LEDGER_FIELDS = ("id", "path", "modificationTime", "dest_path", "length", "error")


def convert_workbooks(
    files: DataFrame,
    layout: Sequence[Section],
    dest_folder: str,
    sheet: str = "Database",
    mount: Mount | None = None,
    on_error: str = "record",
    naming: str = "stem",
    results: str | None = None,
) -> DataFrame:
    """Convert each file row to a PDF report, one output row per input row.

    An ``id`` column on ``files`` is kept (as when retrying ledger rows);
    otherwise the record id is computed. Output: ``path``,
    ``modificationTime``, ``length``, ``id``,
    ``dest_path`` (null when the file failed), ``error`` and ``n_pages``.
    PDFs are written to ``dest_path`` (through ``mount`` when given) from
    the executors. No row is filtered out: repeated rows convert again.

    The conversion runs whenever the result is read, as a stream needs it.
    With a new folder ``results`` it runs once, now: the outcomes are stored
    there, and the reports appear when all of them are written.
    """
    if on_error not in ("record", "fail"):
        raise ValueError("on_error must be 'record' or 'fail'")
    if "id" not in files.columns:
        files = files.withColumn("id", record_id("modificationTime", "path"))
    named = with_destination(files, dest_folder, naming).withColumnRenamed("dest_path", "report_path")
    out = convert_to_paths(named, layout, "report_path", sheet, mount, folder=dest_folder, results=results)
    return fail_on_error(out) if on_error == "fail" else out


def convert_to_paths(
    files: DataFrame,
    layout: Sequence[Section],
    report_path: str,
    sheet: str = "Database",
    mount: Mount | None = None,
    keep: Sequence[str] = (),
    folder: str | None = None,
    results: str | None = None,
) -> DataFrame:
    """``convert_workbooks`` to the destination that each row names.

    The columns ``keep`` are handed through. With ``results`` all
    destinations lie below ``folder``.
    """
    if "id" not in files.columns:
        files = files.withColumn("id", record_id("modificationTime", "path"))
    facts = [*FILE_KEEP, "id", *keep]
    cut = workbook_sections(files, layout, sheet, keep=[*facts, report_path])
    cut = cut.withColumn("sections", F.when(F.col("error").isNull(), F.col("sections")))
    rendered = render_pdfs(cut, keep=[*facts, report_path, "error"])
    rendered = rendered.withColumn(
        "dest_path", F.when(F.col("error").isNull() & F.col("pdf_error").isNull(), F.col(report_path))
    )
    outcome = [*facts, "dest_path", "error", "pdf_error", "n_pages"]
    if results is None:
        written = write_files(rendered, keep=outcome, mount=mount)
    else:
        written = publish_files(rendered, outcome, folder, results, mount=mount)
    error = F.coalesce(F.col("error"), F.col("pdf_error"), F.col("write_error"))
    return written.select(
        *facts, F.when(error.isNull(), F.col("dest_path")).alias("dest_path"), error.alias("error"), "n_pages"
    )


def ledger_rows(converted: DataFrame) -> DataFrame:
    """The ledger's columns from converted rows."""
    return converted.select(*LEDGER_FIELDS)
