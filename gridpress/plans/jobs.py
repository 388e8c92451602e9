"""Conversion jobs over DataFrames of delivered files and the ledger table.

These compose the conversion chain with the ledger sinks for the batch
cases that the streaming job does not cover: converting a given batch of
files, retrying failed versions, and upserting fresh outcomes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.functions import record_id
from gridpress.operators import files as file_ops
from gridpress.operators import ledger as ledger_ops
from gridpress.operators.layouts import Section
from gridpress.operators.versions import VERSION, with_contents
from gridpress.plans.conversion import LEDGER_FIELDS, convert_to_paths, convert_workbooks, ledger_rows
from gridpress.plans.sheet_reports import write_table
from gridpress.session import fresh_dir, small_batches
from gridpress.sinks.files import Mount
from gridpress.sinks.ledger import append_rows, evolve_ledger, read_ledger, replace_ledger
from gridpress.sources.workbooks import spread_files

__all__ = [
    "LEDGER_FIELDS",
    "add_ledger_columns",
    "append_and_return",
    "convert_files",
    "convert_table",
    "merge_ledger",
    "restore_lost_reports",
    "retry_failed",
]


def convert_files(
    files: DataFrame,
    layout: Sequence[Section],
    dest_folder: str,
    sheet: str = "Database",
    mount: Mount | None = None,
) -> DataFrame:
    """Convert every given file row (no filtering, repeats convert again)."""
    cols = ["path", "modificationTime", "length", "content"] + (["id"] if "id" in files.columns else [])
    return convert_workbooks(files.select(*cols), layout, dest_folder, sheet, mount)


def convert_table(
    files: DataFrame,
    layout: Sequence[Section],
    dest_folder: str,
    sheet: str = "Database",
    mount: Mount | None = None,
) -> DataFrame:
    """Convert every row of a scanned table of files, once; returns the outcomes.

    The rows are spread first, so a table written in few row groups still
    decodes on every core.
    """
    files = spread_files(files.select("path", "modificationTime", "length", "content"))
    return convert_workbooks(files, layout, dest_folder, sheet, mount, results=fresh_dir(files.sparkSession, "converted"))


def retry_failed(
    ledger: DataFrame,
    files: DataFrame,
    layout: Sequence[Section],
    dest_folder: str,
    sheet: str = "Database",
    mount: Mount | None = None,
) -> DataFrame:
    """Convert again each failed id whose exact version is still delivered.

    An id failed when none of its rows has a destination. The ledger's id is
    kept even when it no longer recomputes (rows written in another time
    zone). Returns ledger rows for the retried versions.
    """
    failed = (
        ledger_ops.id_status(ledger)
        .where(~F.col("converted"))
        .select("id", "path", "modificationTime")
    )
    # several ids may name the same version, whose contents are fetched once
    delivered = files.select(*file_ops.FILE_COLUMNS).join(failed.select(*VERSION), on=list(VERSION), how="left_semi")
    todo = failed.join(with_contents(delivered.distinct(), files, few=True), on=list(VERSION))
    return ledger_rows(convert_files(todo, layout, dest_folder, sheet, mount))


def restore_lost_reports(
    spark: SparkSession,
    table: str,
    appends: DataFrame,
    files: DataFrame,
    layout: Sequence[Section],
    sheet: str = "Database",
    mount: Mount | None = None,
) -> DataFrame:
    """Convert again every report that another file's report replaced.

    ``appends`` are ledger rows with ``appended_at``; ``files`` the delivered
    versions. New reports go to a new folder beside the old ones, named after
    the lost report and its source, so nothing existing is touched; each gets
    a row in the ledger ``table``. Returns dest_path, path, modificationTime,
    ``restored`` and ``new_path``; a source that is gone or does not convert
    is not restored.
    """
    root = fresh_dir(spark, "lost-reports")
    lost = write_table(ledger_ops.lost_reports(appends), f"{root}/lost")
    delivered = files.select(*file_ops.FILE_COLUMNS).join(lost.select(*VERSION), on=list(VERSION), how="left_semi")
    contents = with_contents(delivered.distinct(), files, few=True)
    folder = f"restored-{uuid.uuid4().hex[:12]}"
    name = F.concat(
        F.regexp_replace("lost_path", r"[^/]*$", ""), F.lit(f"{folder}/"), F.regexp_extract("lost_path", r"([^/]*?)(?:\.pdf)?$", 1),
        F.lit("-"), F.md5(F.concat_ws("|", "lost_path", "path")), F.lit(".pdf"),
    )
    todo = lost.withColumnRenamed("dest_path", "lost_path").join(contents, on=list(VERSION)).withColumn("report_path", name)
    with small_batches(spark):
        done = write_table(convert_to_paths(todo, layout, "report_path", sheet, mount, keep=["lost_path"]), f"{root}/restored")
    append_rows(spark, table, ledger_rows(done.where("dest_path is not null")))
    new = done.select(F.col("lost_path").alias("dest_path"), "path", F.col("dest_path").alias("new_path"))
    return lost.join(new, ["dest_path", "path"], "left").select(
        "dest_path", "path", "modificationTime", F.col("new_path").isNotNull().alias("restored"), "new_path"
    )


def append_and_return(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into the shared folder, append them to the
    ledger table, and return them as written."""
    path = fresh_dir(spark, "ledger-append")
    with small_batches(spark):
        rows.select(*LEDGER_FIELDS).write.parquet(path)
    written = spark.read.parquet(path)
    append_rows(spark, table, written)
    return written


def merge_ledger(
    spark: SparkSession,
    table: str,
    files: DataFrame,
    layout: Sequence[Section],
    dest_folder: str,
    folder: str,
    sheet: str = "Database",
    mount: Mount | None = None,
) -> DataFrame:
    """Upsert fresh outcomes of every seen workbook version by id.

    Ids with a new outcome take it; the others keep one ledger row chosen as
    in ``dedupe_ledger``. The merged rows replace the table in one commit.
    """
    versions = file_ops.seen_workbook_versions(files)
    fresh = ledger_rows(convert_files(with_contents(versions, files), layout, dest_folder, sheet, mount))
    # ids follow from the file facts, so this branch converts nothing
    fresh_ids = versions.select(record_id("modificationTime", "path").alias("id"))
    kept = ledger_ops.dedupe_ledger(read_ledger(spark, table)).join(fresh_ids, on="id", how="left_anti")
    with small_batches(spark):
        return replace_ledger(spark, table, fresh.unionByName(kept), folder)


def add_ledger_columns(spark: SparkSession, table: str, columns: dict[str, str]) -> DataFrame:
    """Extend the ledger with new nullable columns, visible at once."""
    return evolve_ledger(spark, table, columns)
