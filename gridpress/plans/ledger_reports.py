"""Monitoring jobs over the conversion ledger and the landing folder.

Each public job takes ``(spark, tables_dir)``, where the folder holds the
``conversion_ledger`` and ``landing_files`` tables, and returns a lazy
DataFrame. Scans read only the columns a job needs; file contents are
never read except to hash them for duplicate detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpress.operators import batches as batch_ops
from gridpress.operators import files as file_ops
from gridpress.operators import ledger as ledger_ops
from gridpress.operators.layouts import page_breaks as layout_page_breaks
from gridpress.operators.layouts import validate_layouts as check_layouts
from gridpress.operators.settings import validate_settings as check_settings
from gridpress.plans.sheet_reports import write_table
from gridpress.session import fresh_dir
from gridpress.sources.tables import read_table

DEFAULT_DEST = "/out/reports"


def _ledger(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "conversion_ledger")


def _files(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "landing_files")


def _file_facts(spark: SparkSession, d: str) -> DataFrame:
    return _files(spark, d).select(*file_ops.FILE_COLUMNS)


# ------------------------------------------------------------ ledger only


def ledger_status(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.ledger_status(_ledger(spark, d))


def failed_conversions(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.failed_conversions(_ledger(spark, d))


def failure_reasons(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.failure_reasons(_ledger(spark, d))


def status_by_day(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.status_by_day(_ledger(spark, d))


def status_by_site(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.status_by_site(_ledger(spark, d))


def verify_record_ids(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.verify_record_ids(_ledger(spark, d))


def dest_collisions(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.dest_collisions(_ledger(spark, d))


def collision_overwrites(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.collision_overwrites(_ledger(spark, d))


def landing_latency(spark: SparkSession, d: str) -> DataFrame:
    """How long each site's files wait for their ledger row; needs the ledger
    with append times (``ledger_appends``)."""
    return ledger_ops.landing_latency(read_table(spark, d, "ledger_appends"))


def deduplicated_ledger(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.dedupe_ledger(_ledger(spark, d))


def dedupe_ledger(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """The ledger cleaned to one row per id, written as a table."""
    return write_table(ledger_ops.dedupe_ledger(_ledger(spark, d)), out or fresh_dir(spark, "ledger-clean"))


# ------------------------------------------------------- ledger and folder


def missing_sources(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.missing_sources(_ledger(spark, d), _file_facts(spark, d))


def stale_reports(spark: SparkSession, d: str) -> DataFrame:
    return ledger_ops.stale_reports(_ledger(spark, d), _file_facts(spark, d))


def new_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.new_versions(_file_facts(spark, d), _ledger(spark, d))


def late_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.late_files(_file_facts(spark, d), _ledger(spark, d))


def largest_pending_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.largest_pending_files(_file_facts(spark, d), _ledger(spark, d))


def pending_by_site(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.pending_by_site(_file_facts(spark, d), _ledger(spark, d))


def balanced_batches(spark: SparkSession, d: str, batches: int = 64) -> DataFrame:
    """Waiting workbooks split into batches of nearly equal bytes."""
    waiting = file_ops.pending_workbooks(_file_facts(spark, d), _ledger(spark, d))
    return batch_ops.balanced_batches(waiting, batches)


# ------------------------------------------------------------ folder only


def discover_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.discovered_files(_file_facts(spark, d))


def filter_workbooks(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.workbook_files(_file_facts(spark, d))


def record_ids(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.record_ids(_file_facts(spark, d))


def output_paths(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.output_paths(_file_facts(spark, d), DEFAULT_DEST)


def skipped_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.skipped_files(_file_facts(spark, d))


def overwritten_files(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.overwritten_files(_file_facts(spark, d))


def duplicate_contents(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.duplicate_contents(_files(spark, d))


def file_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return file_ops.file_size_quantiles(_file_facts(spark, d))


# ------------------------------------------------------------ configuration


def validate_layouts(spark: SparkSession, d: str) -> DataFrame:
    return check_layouts(read_table(spark, d, "layouts"))


def page_breaks(spark: SparkSession, d: str) -> DataFrame:
    return layout_page_breaks(read_table(spark, d, "layouts"))


def validate_settings(spark: SparkSession, d: str) -> DataFrame:
    return check_settings(read_table(spark, d, "job_settings"), read_table(spark, d, "layouts"))
