"""The conversion chain and the streaming job on hand-built files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridpress.operators.layouts import STANDARD_LAYOUT, Section
from gridpress.plans.conversion import convert_workbooks, workbook_sections
from gridpress.sinks.files import Mount
from gridpress.streaming.pipeline import PipelineSettings, run_pipeline
from xlsx_parts import grid_sheet, workbook

GOOD = workbook([("Database", grid_sheet({1: {1: "Experiment", 2: "E-1 <&>"}, 8: {3: "Sample"}, 9: {3: "S1"}}))])
OTHER = workbook([("database", grid_sheet({1: {1: "x"}}))])
LEGACY = bytes.fromhex("D0CF11E0A1B11AE1") + bytes(64)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def rows(*items):
    return [(p, T0 + dt.timedelta(seconds=k), len(c), c) for k, (p, c) in enumerate(items)]


def test_every_row_converts_or_records_its_reason(spark):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.createDataFrame(
        rows(
            ("file:/in/a.b.xlsx", GOOD),
            ("file:/in/a.b.xlsx", GOOD),
            ("file:/in/lower.xlsx", OTHER),
            ("file:/in/old.xls", LEGACY),
            ("file:/in/cut.xlsx", GOOD[:100]),
            ("file:/in/empty.xlsx", b""),
        ),
        SCHEMA,
    )
    got = convert_workbooks(files, STANDARD_LAYOUT, "/out/r", mount=Mount("/out/r", out_dir)).collect()
    assert len(got) == 6
    by_path = {}
    for r in got:
        by_path.setdefault(r.path, []).append(r)
    assert [r.dest_path for r in by_path["file:/in/a.b.xlsx"]] == ["/out/r/a.b.pdf"] * 2
    assert by_path["file:/in/lower.xlsx"][0].error == "sheet_not_found: Database; available: database"
    assert by_path["file:/in/old.xls"][0].error.startswith("unsupported_format:")
    assert by_path["file:/in/cut.xlsx"][0].error.startswith("corrupt_workbook:")
    assert by_path["file:/in/empty.xlsx"][0].error.startswith("corrupt_workbook:")
    written = os.listdir(out_dir)
    assert written == ["a.b.pdf"]  # no temporary file is left behind
    with open(os.path.join(out_dir, "a.b.pdf"), "rb") as f:
        assert f.read().startswith(b"%PDF-1.4")


def test_a_stray_cell_in_the_last_row_is_no_endless_report(spark):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stray = workbook([("Database", grid_sheet({1: {1: "x"}, 1_048_576: {2: "stray"}}))])
    files = spark.createDataFrame(rows(("file:/in/stray.xlsx", stray), ("file:/in/good.xlsx", GOOD)), SCHEMA)
    layout = (Section(1, "All", 1, 1_048_576, 1, 100), Section(2, "Head", 1, 2, 1, 2))
    found = {r["path"]: r for r in convert_workbooks(files, layout, "/o", mount=Mount("/o", out_dir)).collect()}
    assert found["file:/in/stray.xlsx"]["error"] == "render_failed: the report would have 104857604 cells"
    assert found["file:/in/good.xlsx"]["dest_path"] == "/o/good.pdf" and os.listdir(out_dir) == ["good.pdf"]


def test_on_error_fail_stops_the_query(spark):
    files = spark.createDataFrame(rows(("file:/in/old.xls", LEGACY)), SCHEMA)
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(Exception, match="unsupported_format"):
        convert_workbooks(files, STANDARD_LAYOUT, "/o", mount=Mount("/o", out_dir), on_error="fail").collect()


def test_conversion_plan_has_no_shuffle(spark):
    files = spark.createDataFrame(rows(("file:/in/a.xlsx", GOOD)), SCHEMA)
    plan = convert_workbooks(files, STANDARD_LAYOUT, "/o")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    cut = workbook_sections(files, STANDARD_LAYOUT)
    sections = cut.select("sections").first().sections
    assert [s.n_rows for s in sections] == [9, 2]


def _write(folder, name, data, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    ts = when.timestamp()
    os.utime(path, (ts, ts))


def test_stream_waves_idle_rerun_and_replays(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    s = PipelineSettings(
        source_path=f"file:{landing}",
        dest_path="/out",
        ledger_table="ledger_waves",
        ledger_location=f"file:{root}/ledger",
        source_mount=Mount("file:/landing", f"file:{landing}"),
        dest_mount=Mount("/out", f"{root}/out"),
        layout=STANDARD_LAYOUT,
        max_files_per_trigger=1,
    )
    _write(landing, "site/a.xlsx", GOOD, T0)
    _write(landing, "site/skip.csv", b"a,b", T0)
    _write(landing, "site/_hidden.xlsx", GOOD, T0)
    first = run_pipeline(spark, s).collect()
    assert [(r.path, r.dest_path) for r in first] == [("file:/landing/site/a.xlsx", "/out/a.pdf")]
    _write(landing, "site/sub/b.xlsm", OTHER, T0 - dt.timedelta(days=900))
    _write(landing, "site/a.xlsx", OTHER, T0 + dt.timedelta(days=1))  # overwritten: not read again
    second = run_pipeline(spark, s).collect()
    third = run_pipeline(spark, s).collect()
    assert sorted((r.path, r.error is None) for r in second) == [
        ("file:/landing/site/a.xlsx", True),
        ("file:/landing/site/sub/b.xlsm", False),
    ]
    assert sorted(third) == sorted(second)
    assert os.path.exists(os.path.join(root, "out", "a.pdf"))


def test_running_totals_continue_after_a_restart(spark, sf001):
    from gridpress.sources.tables import read_table
    from gridpress.streaming.aggregates import (
        LEDGER_STREAM_SCHEMA,
        ledger_status_totals,
        run_totals,
        stream_parquet,
    )

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger = read_table(spark, sf001, "conversion_ledger")
    first, second = ledger.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{root}/in/part=1")
    totals = ledger_status_totals(stream_parquet(spark, f"{root}/in", LEDGER_STREAM_SCHEMA))
    run_totals(totals, f"{root}/out", f"{root}/checkpoint")
    second.write.parquet(f"{root}/in/part=2")
    totals = ledger_status_totals(stream_parquet(spark, f"{root}/in", LEDGER_STREAM_SCHEMA))
    got = {r.status: (r.rows, r.bytes) for r in run_totals(totals, f"{root}/out", f"{root}/checkpoint").collect()}
    want = {
        r.status: (r.rows, r.bytes)
        for r in ledger.groupBy(
            F.when(F.col("dest_path").isNotNull(), "converted").otherwise("failed").alias("status")
        ).agg(F.count(F.lit(1)).alias("rows"), F.sum("length").alias("bytes")).collect()
    }
    assert got == want


def test_id_naming_keeps_same_stems_apart(spark):
    out_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = spark.createDataFrame(rows(("file:/x/a.xlsx", GOOD), ("file:/y/a.xlsm", GOOD)), SCHEMA)
    mount = Mount("/o", out_dir)
    stem = convert_workbooks(files, STANDARD_LAYOUT, "/o", mount=mount).collect()
    assert {r.dest_path for r in stem} == {"/o/a.pdf"}
    by_id = convert_workbooks(files, STANDARD_LAYOUT, "/o", mount=mount, naming="id").collect()
    assert sorted(r.dest_path for r in by_id) == sorted(f"/o/a-{r.id}.pdf" for r in by_id)
    assert len({r.dest_path for r in by_id}) == 2
