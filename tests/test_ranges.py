"""Ranges too large for one grid per workbook."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpress.operators import ranges
from gridpress.operators.layouts import Section
from gridpress.plans.sheet_reports import extract_range_frame, section_positions
from gridpress.sources.tables import read_table


@pytest.mark.parametrize("pad_rows", [False, True])
def test_row_by_row_cuts_equal_whole_grids(spark, odd, monkeypatch, pad_rows):
    books, cells = (read_table(spark, odd, t) for t in ("decoded_books", "sheet_cells"))
    layout = (Section(1, "Head", 1, 18, 1, 2), Section(2, "Data", 8, 50, 3, 6), Section(3, "Tail", 5000, 5010, 1, 1))
    whole = section_positions(books, cells, layout, pad_rows=pad_rows, require_cells=not pad_rows)
    expected = sorted(map(tuple, whole.collect()), key=repr)
    monkeypatch.setattr(ranges, "LARGE", 200 if pad_rows else 0)
    rows = section_positions(books, cells, layout, pad_rows=pad_rows, require_cells=not pad_rows)
    assert len(expected) > 5000 and sorted(map(tuple, rows.collect()), key=repr) == expected


def test_a_whole_sheet_with_one_cell_in_its_last_row(spark):
    books = spark.createDataFrame([("b", ["Database"])], "book_id string, sheet_names array<string>")
    cells = spark.createDataFrame([("b", "Database", 1_048_576, 16_384, "end")], "book_id string, sheet string, row int, col int, text string")
    found = extract_range_frame(books, cells, Section(1, "All", 1, 1_048_576, 1, 16_384))
    # most of its 17 billion positions are blank, so only some columns and rows are looked at
    assert [tuple(r) for r in found.where("text is not null").collect()] == [("b", 1_048_576, 16_384, "end")]
    near = extract_range_frame(books, cells, Section(1, "End", 1, 1_048_576, 16_375, 16_384))
    counts = near.agg(F.count("*"), F.count("text"), F.count_distinct("col"), F.max("row")).first()
    assert tuple(counts) == (10_485_760, 1, 10, 1_048_576)
