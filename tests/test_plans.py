"""Plan shape: filters and column pruning reach the parquet scans."""

from __future__ import annotations

from gridpress.plans import ledger_reports, sheet_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sheet_filter_is_pushed_to_the_cell_scan(spark, sf001):
    p = plan(sheet_reports.extract_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,Database)" in p
    assert "kind" not in p.split("ReadSchema")[1].split("\n")[0]


def test_file_contents_are_never_read_for_metadata_jobs(spark, sf001):
    for job in (ledger_reports.discover_files, ledger_reports.pending_by_site, ledger_reports.new_files):
        p = plan(job(spark, sf001))
        schemas = [line for line in p.split("\n") if "landing_files" in line and "ReadSchema" in line]
        assert schemas and all("content" not in s for s in schemas)


def test_section_jobs_shuffle_cells_once(spark, sf001):
    p = plan(sheet_reports.document_reports(spark, sf001))
    cell_exchanges = [line for line in p.split("\n") if "Exchange hashpartitioning(book_id" in line]
    assert len(cell_exchanges) <= 2


def test_each_section_is_sorted_once(spark, sf001):
    for job, sections in ((sheet_reports.extract_sections, 4), (sheet_reports.document_reports, 2)):
        optimized = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("array_sort") == sections


def test_bucketed_cell_table_drops_repeats_without_a_shuffle(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    from gridpress.operators import cells as cell_ops
    from gridpress.sinks.cells import write_cell_table
    from gridpress.sources.tables import read_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        location = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/cells"
        cells = read_table(spark, sf001, "sheet_cells")
        table = write_cell_table(cells, "cells_bucketed", 8, f"file:{location}")
        assert "Exchange" not in plan(cell_ops.dedupe_cells(table))
        assert "Exchange" in plan(cell_ops.dedupe_cells(cells))
        assert cell_ops.dedupe_cells(table).count() == cell_ops.dedupe_cells(cells).count()
        # the largest workbook's cells lie in all buckets
        book = table.groupBy("book_id").count().orderBy(F.desc("count")).first()["book_id"]
        files = table.where(F.col("book_id") == book).select(F.input_file_name().alias("f"))
        assert files.select(F.regexp_extract("f", r"_(\d{5})\.", 1)).distinct().count() == 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
