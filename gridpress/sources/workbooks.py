"""Spark operators that decode workbook bytes into sheets and typed cells.

Both operators run the per-file decoder (``gridpress.sources.xlsx``) inside
``mapInArrow``: Spark partitions the file rows, each task streams its
files through the decoder and emits Arrow batches of bounded size. Only the
columns the decoder needs are handed to Python, so the scan below prunes
everything else. No shuffle is involved. A workbook is the unit of work
and cannot be split; ``spread_files`` spreads a narrow table scan first.

* ``read_workbooks``: one row per file with ``sheet_names`` and a nested
  ``sheets`` array (optionally only one sheet and only the cells inside a
  bounding box, while ``last_row`` still counts the whole sheet);
* ``workbook_cells``: a flat table, one row per cell, plus one row per
  file that failed to decode (with ``error`` set and no cell).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gridpress.operators.batches import spread_by_bytes
from gridpress.session import ship_package
from gridpress.sources.xlsx import Cell, SheetStats, WorkbookError, open_workbook

CELL_TYPE = StructType(
    [
        StructField("row", IntegerType()),
        StructField("col", IntegerType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("num", DoubleType()),
        StructField("ts", TimestampNTZType()),
    ]
)
SHEET_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("last_row", IntegerType()),
        StructField("last_col", IntegerType()),
        StructField("n_cells", LongType()),
        StructField("cells", ArrayType(CELL_TYPE)),
    ]
)

_ARROW_CELL = pa.struct(
    [
        ("row", pa.int32()),
        ("col", pa.int32()),
        ("kind", pa.string()),
        ("text", pa.string()),
        ("num", pa.float64()),
        ("ts", pa.timestamp("us")),
    ]
)
_ARROW_SHEET = pa.struct(
    [
        ("name", pa.string()),
        ("last_row", pa.int32()),
        ("last_col", pa.int32()),
        ("n_cells", pa.int64()),
        ("cells", pa.list_(_ARROW_CELL)),
    ]
)

# Cells after which decoded ones are emitted as an Arrow batch.
CELL_BATCH_ROWS = 32_768

# Stands in the row of a file that failed to decode.
NO_CELL = Cell(None, None, None, None)


def spread_files(files: DataFrame) -> DataFrame:
    """Spread a scanned table of file rows over the cluster before decoding.

    A table of file bytes written in few row groups scans as very few
    partitions, which would put every decode in one task. When the scan
    gives fewer partitions than the cluster has cores, the rows are packed
    into tasks of nearly equal bytes; scans that already split widely, and
    streams, are left as they are. Call it on a scan (with projections or
    filters only): counting the partitions of a plan that shuffles would run
    that shuffle. The rows have path and length.
    """
    if files.isStreaming:
        return files
    target = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= target:
        return files
    return spread_by_bytes(files, target)


def _keep_fields(df: DataFrame, keep: Sequence[str]) -> list[StructField]:
    return [df.schema[c] for c in keep]


def _decode_one(
    content: bytes | None,
    sheet: str | None,
    bbox: tuple[int, int, int, int] | None,
    max_unpacked: int | None,
) -> tuple[list[str] | None, list[dict] | None, str | None]:
    try:
        wb = open_workbook(content or b"", max_unpacked)
        names = list(wb.sheet_names)
        wanted = names if sheet is None else [n for n in names if n == sheet][:1]
        wb.check_other_parts(wanted)
        sheets = []
        for name in wanted:
            stats = SheetStats()
            cells = []
            for chunk in wb.iter_cells(name, stats, bbox):
                cells.extend(chunk)
            sheets.append(
                {
                    "name": name,
                    "last_row": stats.last_row or None,
                    "last_col": stats.last_col or None,
                    "n_cells": stats.n_cells,
                    "cells": cells,
                }
            )
        return names, sheets, None
    except WorkbookError as e:
        return None, None, str(e)
    except Exception as e:  # any decoder crash is a corrupt file, not a failed task
        return None, None, f"corrupt_workbook: {type(e).__name__}: {e}"


def _cell_columns(cells: Sequence[Cell]) -> list[pa.Array]:
    """One array per cell field; far cheaper than handing Arrow a dict per cell."""
    return [pa.array([c[k] for c in cells], field.type) for k, field in enumerate(_ARROW_CELL)]


def _offsets(lists: Sequence[Sequence | None]) -> pa.Array:
    """Where each list starts in their concatenation; null for a missing list."""
    starts = accumulate((len(x or ()) for x in lists), initial=0)
    return pa.array([start if x is not None else None for start, x in zip(starts, [*lists, ()], strict=True)], pa.int32())


def _sheet_lists(files: Sequence[list[dict] | None]) -> pa.Array:
    """The ``sheets`` column of decoded files."""
    sheets = [s for found in files for s in found or ()]
    cells = pa.StructArray.from_arrays(_cell_columns([c for s in sheets for c in s["cells"]]), fields=list(_ARROW_CELL))
    facts = [pa.array([s[f.name] for s in sheets], f.type) for f in _ARROW_SHEET if f.name != "cells"]
    cell_lists = pa.ListArray.from_arrays(_offsets([s["cells"] for s in sheets]), cells)
    return pa.ListArray.from_arrays(
        _offsets(files), pa.StructArray.from_arrays([*facts, cell_lists], fields=list(_ARROW_SHEET))
    )


def read_workbooks(
    files: DataFrame,
    sheet: str | None = None,
    bbox: tuple[int, int, int, int] | None = None,
    keep: Sequence[str] = ("path", "modificationTime", "length"),
    content: str = "content",
    max_unpacked: int | None = None,
) -> DataFrame:
    """Decode each file row: ``keep`` columns, ``sheet_names``, ``sheets``, ``error``.

    With ``sheet`` only that sheet (exact name) is decoded; with ``bbox`` =
    (min_row, max_row, min_col, max_col) its cells are limited to that box.
    A file that cannot be decoded gets null sheets and an ``error`` that
    starts with its reason word. Decoded files are handed on whenever they
    hold ``CELL_BATCH_ROWS`` cells together, so a task's memory does not grow
    with its number of files.
    """
    keep = list(keep)
    ship_package(files.sparkSession)
    out_schema = StructType(
        _keep_fields(files, keep)
        + [
            StructField("sheet_names", ArrayType(StringType())),
            StructField("sheets", ArrayType(SHEET_TYPE)),
            StructField("error", StringType()),
        ]
    )
    arrow_out = pa.schema(
        [("sheet_names", pa.list_(pa.string())), ("sheets", pa.list_(_ARROW_SHEET)), ("error", pa.string())]
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = batch.column(content)
            decoded: dict[str, list] = {n: [] for n in arrow_out.names}
            first = held = 0
            for i in range(batch.num_rows):
                names, sheets, err = _decode_one(blobs[i].as_py(), sheet, bbox, max_unpacked)
                for column, value in zip(decoded.values(), (names, sheets, err), strict=True):
                    column.append(value)
                held += sum(len(s["cells"]) for s in sheets or ())
                if held < CELL_BATCH_ROWS and i + 1 < batch.num_rows:
                    continue
                columns = {**decoded, "sheets": _sheet_lists(decoded["sheets"])}
                extra = pa.RecordBatch.from_pydict(columns, schema=arrow_out)
                given = batch.slice(first, i + 1 - first)
                first, held = i + 1, 0
                for column in decoded.values():
                    column.clear()
                yield pa.RecordBatch.from_arrays(
                    [given.column(c) for c in keep] + list(extra.columns),
                    names=keep + arrow_out.names,
                )

    return files.select(*dict.fromkeys(keep + [content])).mapInArrow(decode, out_schema)


def _read_through(workbook, names: Sequence[str]) -> None:
    """Read all sheets once without keeping cells, so that damage anywhere
    shows before the first cell is given out."""
    for name in names:
        for _ in workbook.iter_cells(name):
            pass


def workbook_cells(
    files: DataFrame,
    sheet: str | None = None,
    keep: Sequence[str] = ("path", "modificationTime", "length"),
    content: str = "content",
    max_unpacked: int | None = None,
) -> DataFrame:
    """Flat typed cells of every sheet (or of ``sheet`` only).

    Columns: ``keep``, ``sheet``, ``row``, ``col``, ``kind``, ``text``,
    ``num``, ``ts`` and ``error``. A file that fails to decode yields one row
    with ``error`` set and null cell fields, so failures stay visible, and
    no cells of it, whatever its size. Batches are emitted every
    ``CELL_BATCH_ROWS`` cells, so a huge sheet streams through without being
    held whole; such a workbook is first read through to its end.
    """
    keep = list(keep)
    ship_package(files.sparkSession)
    out_schema = StructType(
        _keep_fields(files, keep)
        + [StructField("sheet", StringType())]
        + list(CELL_TYPE.fields)
        + [StructField("error", StringType())]
    )
    cell_names = ["sheet", *CELL_TYPE.names, "error"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells: list[Cell] = []
        source_rows: list[int] = []
        sheets: list[str | None] = []
        errors: list[str | None] = []

        def flush(batch: pa.RecordBatch) -> pa.RecordBatch:
            idx = pa.array(source_rows, pa.int64())
            out = pa.RecordBatch.from_arrays(
                [batch.column(c).take(idx) for c in keep]
                + [pa.array(sheets, pa.string()), *_cell_columns(cells), pa.array(errors, pa.string())],
                names=keep + cell_names,
            )
            for v in (cells, source_rows, sheets, errors):
                v.clear()
            return out

        def add(i: int, sheet_name: str | None, found: Sequence[Cell], error: str | None = None) -> None:
            cells.extend(found)
            source_rows.extend([i] * len(found))
            sheets.extend([sheet_name] * len(found))
            errors.extend([error] * len(found))

        for batch in batches:
            blobs = batch.column(content)
            for i in range(batch.num_rows):
                try:
                    wb = open_workbook(blobs[i].as_py() or b"", max_unpacked)
                    names = wb.sheet_names if sheet is None else [n for n in wb.sheet_names if n == sheet][:1]
                    if sheet is not None and not names:
                        wb.check_other_parts(names)
                        raise WorkbookError(
                            "sheet_not_found", f"{sheet}; available: {', '.join(wb.sheet_names)}"
                        )
                    wb.check_other_parts(names)
                    pending: list[tuple[str, list[Cell]]] = []
                    held = 0
                    sound = False
                    for name in names:
                        for chunk in wb.iter_cells(name):
                            pending.append((name, chunk))
                            held += len(chunk)
                            if held >= CELL_BATCH_ROWS:
                                if not sound:
                                    _read_through(wb, names)
                                    sound = True
                                for name_, found in pending:
                                    add(i, name_, found)
                                pending.clear()
                                held = 0
                                yield flush(batch)
                    for name_, found in pending:
                        add(i, name_, found)
                except WorkbookError as e:
                    add(i, None, [NO_CELL], str(e))
                except Exception as e:  # a decoder crash marks the file, not the task
                    add(i, None, [NO_CELL], f"corrupt_workbook: {type(e).__name__}: {e}")
                if len(source_rows) >= CELL_BATCH_ROWS:
                    yield flush(batch)
            if source_rows:
                yield flush(batch)

    return files.select(*dict.fromkeys(keep + [content])).mapInArrow(decode, out_schema)


def chosen_sheet(workbooks: DataFrame, sheet: str) -> DataFrame:
    """Pick ``sheet`` from decoded workbooks: adds ``last_row``, ``n_cells``,
    ``cells`` (row, col, text) and turns a missing sheet into an error."""
    picked = F.try_element_at(
        F.filter(F.col("sheets"), lambda s: s["name"] == F.lit(sheet)), F.lit(1)
    )
    missing = F.concat(
        F.lit(f"sheet_not_found: {sheet}; available: "), F.array_join(F.col("sheet_names"), ", ")
    )
    error = F.coalesce(F.col("error"), F.when(picked.isNull(), missing))
    cells = F.transform(
        picked["cells"], lambda c: F.struct(c["row"].alias("row"), c["col"].alias("col"), c["text"].alias("text"))
    )
    return workbooks.select(
        "*",
        picked["last_row"].alias("last_row"),
        picked["n_cells"].alias("n_cells"),
        cells.alias("cells"),
        error.alias("sheet_error"),
    ).drop("sheets").drop("error").withColumnRenamed("sheet_error", "error")
