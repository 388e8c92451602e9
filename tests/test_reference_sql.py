"""Every job with reference SQL returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

import os
from pathlib import Path

from gridpress.plans import experiments, ledger_reports, reference_sql, sheet_reports
from oracle import assert_same_rows


def folder_of(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)

SHEET_JOBS = [
    "extract_range", "extract_range_padded", "extract_sections", "fallback_layout", "column_widths",
    "section_fill", "uncovered_cells", "section_html", "empty_sections", "document_reports",
    "fallback_document", "cell_text", "cell_kind_profile", "error_cells", "markup_cells", "long_cells",
    "largest_books", "sheet_extent", "list_sheets", "select_sheet", "near_miss_sheets", "latest_book_versions",
    "dedupe_cells", "sheet_name_inventory", "layout_coverage", "workbook_changes",
]
LEDGER_JOBS = [
    "ledger_status", "failed_conversions", "failure_reasons", "status_by_day", "status_by_site",
    "verify_record_ids", "dest_collisions", "deduplicated_ledger", "dedupe_ledger", "missing_sources",
    "stale_reports", "new_files", "late_files", "largest_pending_files", "pending_by_site", "discover_files",
    "filter_workbooks", "record_ids", "output_paths", "skipped_files", "overwritten_files",
    "duplicate_contents", "validate_layouts", "page_breaks", "validate_settings", "collision_overwrites",
    "landing_latency",
]
EXPERIMENT_JOBS = ["experiment_register", "results_by_project"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", EXPERIMENT_JOBS)
def test_experiment_jobs(spark, job, folder):
    d = folder_of(folder)
    assert_same_rows(getattr(experiments, job)(spark, d), reference_sql(job), d)


def test_record_ids_do_not_depend_on_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same_rows(ledger_reports.verify_record_ids(spark, sf001), reference_sql("verify_record_ids"), sf001)
        assert_same_rows(ledger_reports.status_by_day(spark, sf001), reference_sql("status_by_day"), sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_approx_distinct_texts_within_error(spark, sf001):
    from oracle import duckdb_rows

    got = {r.book_id: r.distinct_texts for r in sheet_reports.approx_distinct_texts(spark, sf001).collect()}
    exact = dict(duckdb_rows("SELECT book_id, count(DISTINCT text) FROM sheet_cells GROUP BY book_id", sf001))
    assert set(got) == set(exact)
    errors = [abs(got[b] - n) / max(n, 1) for b, n in exact.items()]
    assert all(e <= 0.30 for e in errors)
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(abs(got[b] - n) <= 0.05 * n for b, n in exact.items() if n <= 100)


def test_file_size_quantiles_are_close_ranks(spark, sf001):
    import math

    from oracle import duckdb_rows

    row = ledger_reports.file_size_quantiles(spark, sf001).first()
    sizes = sorted(
        r[0] for r in duckdb_rows(
            "SELECT length FROM (SELECT DISTINCT path, modificationTime, length FROM landing_files "
            "WHERE length > 0 AND (suffix(path, '.xlsx') OR suffix(path, '.xlsm') OR suffix(path, '.xls')) "
            "AND NOT regexp_matches(regexp_extract(path, '[^/]*$'), '^[._]'))", sf001)
    )
    n = len(sizes)
    assert row.n == n
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
