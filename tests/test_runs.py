"""Runs of a settings table, and files packed into even batches."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from gridpress.operators.batches import balanced_batches, spread_by_bytes
from gridpress.sinks.files import Mount
from gridpress.streaming.pipeline import PipelineSettings, run_pipeline
from test_conversion import GOOD, OTHER, T0, _write

SETTINGS = "run_name string, source_path string, dest_path string, ledger_table string, worksheet_name string, layout string, checkpoint_path string"
LAYOUTS = "layout string, ordinal int, title string, min_row int, max_row int, min_col int, max_col int, page_break boolean"


def test_later_rows_carry_the_sheet_that_was_used(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "landing/a.xlsx", GOOD, T0)
    settings = {"dest_mount": Mount("/out", f"{root}/out"), "ledger_location": f"file:{root}/ledger"}
    first = PipelineSettings(f"file:{root}/landing", "/out", "ledger_sheets", **settings)
    assert [r["dest_path"] for r in run_pipeline(spark, first).collect()] == ["/out/a.pdf"]
    _write(root, "landing/b.xlsx", OTHER, T0)
    second = PipelineSettings(f"file:{root}/landing", "/out", "ledger_sheets", "database", record_sheet=True, **settings)
    rows = {r["path"].rsplit("/", 1)[1]: (r["dest_path"], r["sheet"]) for r in run_pipeline(spark, second).collect()}
    assert rows == {"a.xlsx": ("/out/a.pdf", None), "b.xlsx": ("/out/b.pdf", "database")}


def test_batches_hold_equal_shares(spark):
    sizes = [(f"p{i}", i * i % 977 + 1) for i in range(5000)] + [("huge", 400_000), ("none", 0)]
    files = spark.createDataFrame(sizes, "path string, length long")
    total = sum(n for _, n in sizes)
    found = balanced_batches(files.repartition(7), 64).collect()
    assert Counter((r["path"], r["length"]) for r in found) == Counter(sizes)
    bytes_of = Counter()
    for r in found:
        bytes_of[r["batch"]] += r["length"]
    assert set(bytes_of) <= set(range(1, 65)) and max(bytes_of.values()) <= total / 64 + 400_000
    again = balanced_batches(files.orderBy("length").coalesce(1), 64)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found}
    spread = spread_by_bytes(files, 8)
    parts = [sum(r["length"] for r in part) for part in spread.rdd.glom().collect()]
    assert len(parts) == 8 and sum(parts) == total and max(parts) <= total / 8 + 400_000
    assert balanced_batches(files.where("length < 0"), 4).count() == 0
