"""Operators hand on what they have done before it grows large."""

from __future__ import annotations

import pyarrow as pa
from xlsx_parts import grid_sheet, workbook
from gridpress.sources.workbooks import read_workbooks


def task_of(monkeypatch, operator, df, **options):
    """The function that an operator runs in its tasks."""
    monkeypatch.setattr(type(df), "mapInArrow", lambda _self, function, _schema: function)
    return operator(df, **options)


def test_decoded_workbooks_are_emitted_by_their_cells(spark, monkeypatch):
    monkeypatch.setattr("gridpress.sources.workbooks.CELL_BATCH_ROWS", 5)
    book = workbook([("Database", grid_sheet({1: {1: "x", 2: "x"}, 2: {1: "x", 2: "x"}}))])
    contents = [book, b"broken", book, book]
    decode = task_of(monkeypatch, read_workbooks, spark.createDataFrame([], "path string, content binary"), keep=["path"])
    out = list(decode([pa.RecordBatch.from_pydict({"path": list("abcd"), "content": contents})]))
    assert [b.column("path").to_pylist() for b in out] == [["a", "b", "c"], ["d"]]
    assert [e is None for b in out for e in b.column("error").to_pylist()] == [True, False, True, True]
