"""Finding the separate tables of a sheet: groups of filled cells that touch.

Two filled cells belong together when a chain of filled cells joins them,
each touching the next at a side or a corner. The work is cut by rows:

1. neighbouring cells of a row become runs, with window functions;
2. within bands of ``BAND_ROWS`` rows, touching runs are joined to parts;
3. parts that reach a band's first or last row meet those of the next band.

A task holds one band, or the border rows of one sheet's bands, never a
whole sheet. Chains are followed inside a task, so their length costs no
further shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.session import ship_package

#: Rows that one task looks at together; 1,024 such bands make a full sheet.
BAND_ROWS = 1024

#: Cells that one task sorts on average, however many there are in all.
TASK_CELLS = 1 << 18

_PART = (
    "book_id string, sheet string, min_row int, max_row int, min_col int, max_col int, cells long, "
    "border array<struct<row:int,first:int,last:int>>"
)
_RUN = pa.struct([("row", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])


def task_count(cells: DataFrame) -> int:
    """Tasks for the work on ``cells``, so that tasks grow in number, not in size.

    Left to itself Spark merges partitions by their compressed bytes, which
    are few for cells, until one task holds almost all of them.
    """
    usual = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(usual, -(-cells.count() // TASK_CELLS))


def filled_runs(cells: DataFrame, tasks: int) -> DataFrame:
    """Runs of filled cells that stand side by side in a row.

    A cell counts once however often it is stored; null and empty texts are
    not filled. Rows of one band share one of ``tasks`` partitions from here on.
    """
    place = ["book_id", "sheet", "row", "col"]
    band = F.floor(F.col("row") / BAND_ROWS).alias("band")
    filled = cells.where(F.col("text").isNotNull() & (F.col("text") != "")).select(*place, band)
    filled = filled.repartition(tasks, "book_id", "sheet", "band").distinct()
    # the difference stays the same as long as columns follow each other
    in_row = Window.partitionBy("book_id", "sheet", "band", "row").orderBy("col")
    island = F.col("col") - F.row_number().over(in_row)
    return (
        filled.withColumn("island", island)
        .groupBy("book_id", "sheet", "band", "row", "island")
        .agg(F.min("col").alias("first"), F.max("col").alias("last"), F.count("*").alias("cells"))
        .drop("island")
    )


def joined(n: int, pairs: Iterable[tuple[int, int]]) -> np.ndarray:
    """Smallest member of each item's group when pairs belong together."""
    leader = list(range(n))

    def find(x: int) -> int:
        while leader[x] != x:
            leader[x] = leader[leader[x]]
            x = leader[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        leader[max(a, b)] = min(a, b)
    return np.array([find(x) for x in range(n)], dtype=np.int64)


def touching(row: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of runs in neighbouring rows that touch at a side or a corner.

    Runs are sorted by row and first column, and do not touch within a row.
    """
    width = int(last.max()) + 3
    starts, ends = row * width + first, row * width + last
    below = (row + 1) * width
    low = np.searchsorted(ends, below + first - 1, side="left")
    high = np.searchsorted(starts, below + last + 1, side="right")
    counts = np.maximum(high - low, 0)
    upper = np.repeat(np.arange(len(row)), counts)
    return upper, np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)


def join_parts(parts: pa.Table, height: int) -> pa.Table:
    """Join the parts of one sheet whose border runs touch.

    Of a joined part's border, runs in the first and last row of its band of
    ``height`` rows remain: only there can it touch another band's parts.
    """
    border = parts["border"].combine_chunks()
    owner = np.repeat(np.arange(len(parts)), border.value_lengths().to_numpy())
    runs = border.flatten()
    row, first, last = (runs.field(k).to_numpy().astype(np.int64) for k in range(3))
    order = np.lexsort((first, row))
    owner, row, first, last = owner[order], row[order], first[order], last[order]
    a, b = touching(row, first, last) if len(row) else (owner, owner)
    leader = joined(len(parts), zip(owner[a].tolist(), owner[b].tolist(), strict=True))
    heads, group = np.unique(leader, return_inverse=True)

    def total(name: str, fold: np.ufunc) -> np.ndarray:
        values = parts[name].to_numpy()
        out = values[heads].copy() if fold is not np.add else np.zeros(len(heads), dtype=values.dtype)
        fold.at(out, group, values)
        return out

    edge = np.isin(row % height, (0, height - 1))
    of_group = group[owner[edge]]
    by_group = np.argsort(of_group, kind="stable")
    offsets = np.concatenate(([0], np.cumsum(np.bincount(of_group, minlength=len(heads)))))
    kept = pa.StructArray.from_arrays(
        [pa.array(x[edge][by_group], pa.int32()) for x in (row, first, last)], fields=list(_RUN)
    )
    return pa.table(
        {
            "book_id": parts["book_id"].take(pa.array(heads)),
            "sheet": parts["sheet"].take(pa.array(heads)),
            "min_row": total("min_row", np.minimum),
            "max_row": total("max_row", np.maximum),
            "min_col": total("min_col", np.minimum),
            "max_col": total("max_col", np.maximum),
            "cells": total("cells", np.add),
            "border": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), kept),
        }
    )


def detect_tables(cells: DataFrame) -> DataFrame:
    """Each table's smallest rectangle and number of filled cells.

    ``cells`` has book_id, sheet, row, col and text. Returns book_id, sheet,
    min_row, max_row, min_col, max_col and cells; a lone cell is a table,
    and rectangles may overlap. Sheets without filled cells give no rows.
    The cells are counted first, which is cheap for a stored table.
    """
    ship_package(cells.sparkSession)
    run = F.struct("row", "first", "last")
    tasks = task_count(cells)
    parts = filled_runs(cells, tasks).select(
        "book_id", "sheet", F.col("row").alias("min_row"), F.col("row").alias("max_row"),
        F.col("first").alias("min_col"), F.col("last").alias("max_col"), "cells", F.array(run).alias("border"), "band",
    )

    def in_band(band: pa.Table) -> pa.Table:
        return join_parts(band, BAND_ROWS)

    def in_sheet(borders: pa.Table) -> pa.Table:
        return join_parts(borders, 1 << 32)

    banded = parts.groupBy("book_id", "sheet", "band").applyInArrow(in_band, _PART)
    # a part that reaches no border is complete and stays with its band
    rest = F.when(F.size("border") == 0, F.floor(F.col("min_row") / BAND_ROWS)).otherwise(-1)
    dealt = banded.withColumn("band", rest).repartition(tasks, "book_id", "sheet", "band")
    tables = dealt.groupBy("book_id", "sheet", "band").applyInArrow(in_sheet, _PART)
    return tables.drop("border")
