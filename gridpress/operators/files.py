"""Operators over a landing folder's file rows.

A file row has the columns a binary-file listing gives: ``path``,
``modificationTime``, ``length`` and (optionally) ``content``. A table of
deliveries may hold several versions of one path and repeated rows; the
operators below apply the listing's rules (no empty or hidden files) and
the job's rules (case-sensitive workbook suffixes; a path counts once, at
its first version, as a path-keyed file stream sees it). None of them reads
``content`` except ``duplicate_contents``, so the scan prunes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.functions import (
    is_hidden_name,
    is_listed,
    is_workbook_path,
    output_path,
    record_id,
    site,
    strip_scheme,
)

FILE_COLUMNS = ("path", "modificationTime", "length")


def listed_files(files: DataFrame) -> DataFrame:
    """Files a directory listing returns: non-empty, name not hidden."""
    return files.where(is_listed("path", "length"))


def workbook_files(files: DataFrame) -> DataFrame:
    """Rows whose path carries a workbook suffix (case-sensitive); repeats kept."""
    return files.where(is_workbook_path("path"))


def first_versions(files: DataFrame, *extra: str) -> DataFrame:
    """One row per path: its earliest version's time, length and ``extra``.

    A partial aggregate keyed by path, so a path delivered many times costs
    one small buffer per task.
    """
    first = F.min_by(F.struct("modificationTime", "length", *extra), F.col("modificationTime"))
    return files.groupBy("path").agg(first.alias("v")).select(
        "path",
        F.col("v.modificationTime").alias("modificationTime"),
        F.col("v.length").alias("length"),
        *[F.col(f"v.{c}").alias(c) for c in extra],
    )


def discovered_files(files: DataFrame) -> DataFrame:
    """What the folder's listing shows: each listed path at its first version."""
    return first_versions(listed_files(files).select(*FILE_COLUMNS))


def seen_workbooks(files: DataFrame, *extra: str) -> DataFrame:
    """Listed workbook paths, each once at its first version."""
    listed = workbook_files(listed_files(files))
    return first_versions(listed.select(*FILE_COLUMNS, *extra), *extra)


def seen_workbook_versions(files: DataFrame) -> DataFrame:
    """Distinct (path, modificationTime) versions of listed workbook paths."""
    return (
        workbook_files(listed_files(files))
        .select(*FILE_COLUMNS)
        .dropDuplicates(["path", "modificationTime"])
    )


def record_ids(files: DataFrame) -> DataFrame:
    """The ledger id of every distinct delivered version."""
    return (
        files.select("path", "modificationTime")
        .distinct()
        .select("path", "modificationTime", record_id("modificationTime", "path").alias("id"))
    )


def output_paths(files: DataFrame, dest_folder: str) -> DataFrame:
    """Each distinct path's local path and report destination."""
    return (
        files.select("path")
        .distinct()
        .select(
            "path",
            strip_scheme("path").alias("local_path"),
            output_path("path", dest_folder).alias("dest_path"),
        )
    )


def skipped_files(files: DataFrame) -> DataFrame:
    """Paths the conversion never records, judged on their first version."""
    first = first_versions(files.select(*FILE_COLUMNS))
    reason = (
        F.when(F.col("length") == 0, F.lit("empty_file"))
        .when(is_hidden_name("path"), F.lit("hidden_name"))
        .when(~is_workbook_path("path"), F.lit("not_a_workbook"))
    )
    return first.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def overwritten_files(files: DataFrame) -> DataFrame:
    """Paths delivered with two or more distinct modification times."""
    last = F.max_by(F.col("length"), F.col("modificationTime"))
    return (
        files.groupBy("path")
        .agg(
            F.count_distinct("modificationTime").alias("versions"),
            F.min("modificationTime").alias("first_time"),
            F.max("modificationTime").alias("last_time"),
            last.alias("last_length"),
        )
        .where(F.col("versions") >= 2)
    )


def duplicate_contents(files: DataFrame) -> DataFrame:
    """Byte-identical listed files under two or more distinct paths.

    The content is hashed where it is read, so only 32-character digests
    cross the shuffle.
    """
    hashed = listed_files(files).select(
        F.md5("content").alias("content_md5"), "length", "path"
    ).distinct()
    return (
        hashed.groupBy("content_md5")
        .agg(
            F.min("length").alias("length"),
            F.count_distinct("path").alias("n_paths"),
            F.array_sort(F.collect_set("path")).alias("paths"),
        )
        .where(F.col("n_paths") >= 2)
    )


def pending_workbooks(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seen workbook paths that no ledger row mentions, at their first version."""
    known = ledger.select("path").distinct()
    return seen_workbooks(files).join(known, on="path", how="left_anti")


def largest_pending_files(files: DataFrame, ledger: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest pending workbooks, ties by path, ranked 1..n."""
    order = [F.col("length").desc(), F.col("path").asc()]
    top = pending_workbooks(files, ledger).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "path",
        "length",
        "modificationTime",
    )


def pending_by_site(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Backlog per landing site: pending files, their bytes and the oldest."""
    return (
        pending_workbooks(files, ledger)
        .groupBy(site("path").alias("site"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("bytes"),
            F.min("modificationTime").alias("oldest"),
        )
    )


def file_size_quantiles(files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th size percentiles of
    seen workbook versions; each percentile is a size that occurs."""
    versions = seen_workbook_versions(files)
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return versions.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def new_versions(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Seen workbook versions without a ledger row by id; ``path_known`` marks
    those whose path the ledger already holds (a path-keyed rerun skips them)."""
    versions = seen_workbook_versions(files).withColumn(
        "id", record_id("modificationTime", "path")
    )
    ids = ledger.select("id").distinct()
    paths = ledger.select("path").distinct().withColumn("path_known", F.lit(True))
    return (
        versions.join(ids, on="id", how="left_anti")
        .join(paths, on="path", how="left")
        .select(
            "id",
            "path",
            "modificationTime",
            "length",
            F.coalesce(F.col("path_known"), F.lit(False)).alias("path_known"),
        )
    )


def late_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending workbooks older than the newest file the ledger has seen.

    The ledger's newest time is a scalar subquery, not a join.
    """
    newest = ledger.select(F.max("modificationTime")).scalar()
    behind = F.floor(
        (F.unix_micros(newest) - F.unix_micros(F.col("modificationTime"))) / F.lit(1_000_000)
    ).cast("long")
    return (
        pending_workbooks(files, ledger)
        .where(F.col("modificationTime") < newest)
        .select("path", "modificationTime", behind.alias("behind_seconds"))
    )


def arrivals_by_site(files: DataFrame) -> DataFrame:
    """Every delivered row counted per site with bytes and newest time."""
    return files.groupBy(site("path").alias("site")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
    )

