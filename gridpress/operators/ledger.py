"""Monitoring and cleaning of the conversion ledger.

The ledger has one row per processed file version: ``id`` (MD5 of the UTC
time and path), ``path``, ``modificationTime``, ``dest_path`` (null when
conversion failed), ``length`` and ``error``. Replayed batches and retries
repeat ids, so most reports first fold rows into one status per id with a
partial aggregate keyed by id, then aggregate those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.functions import error_reason, record_id, site, utc_date
from gridpress.operators.quantiles import exact_quantiles

LEDGER_COLUMNS = ("id", "path", "modificationTime", "dest_path", "length", "error")


def id_status(ledger: DataFrame) -> DataFrame:
    """One row per id: converted flag, row count, bytes and its file facts.

    An id is converted when any of its rows has a destination. ``bytes`` is
    the largest length among its rows; ``error`` the smallest non-null one.
    """
    return ledger.groupBy("id").agg(
        F.max(F.col("dest_path").isNotNull()).alias("converted"),
        F.count(F.lit(1)).alias("rows"),
        F.max("length").alias("bytes"),
        F.min("path").alias("path"),
        F.min("modificationTime").alias("modificationTime"),
        F.max("modificationTime").alias("latest"),
        F.min("error").alias("error"),
    )


def _status_word(converted: F.Column) -> F.Column:
    return F.when(converted, F.lit("converted")).otherwise(F.lit("failed"))


def ledger_status(ledger: DataFrame) -> DataFrame:
    """Per outcome: files (ids), ledger rows, bytes and the newest file time."""
    return (
        id_status(ledger)
        .groupBy(_status_word(F.col("converted")).alias("status"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").alias("rows"),
            F.sum("bytes").alias("bytes"),
            F.max("latest").alias("latest"),
        )
    )


def dedupe_ledger(ledger: DataFrame) -> DataFrame:
    """One row per id: a converted row first, else one with an error; then the
    smallest destination, then the smallest error, nulls last."""
    preference = F.struct(
        F.col("dest_path").isNull(),
        F.col("dest_path"),
        F.col("error").isNull(),
        F.col("error"),
    )
    best = F.min_by(F.struct(*LEDGER_COLUMNS), preference)
    return ledger.groupBy("id").agg(best.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in LEDGER_COLUMNS]
    )


def failed_conversions(ledger: DataFrame) -> DataFrame:
    """File versions that never converted, with their error's reason word."""
    return (
        id_status(ledger)
        .where(~F.col("converted"))
        .select(
            "id",
            "path",
            "modificationTime",
            F.coalesce(error_reason("error"), F.lit("unknown")).alias("reason"),
            "error",
        )
    )


def failure_reasons(ledger: DataFrame) -> DataFrame:
    """Failed ids and their bytes per failure reason."""
    return (
        id_status(ledger)
        .where(~F.col("converted"))
        .groupBy(F.coalesce(error_reason("error"), F.lit("unknown")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    )


def status_by_day(ledger: DataFrame) -> DataFrame:
    """Converted and failed ids per UTC modification date."""
    return (
        id_status(ledger)
        .groupBy(utc_date("modificationTime").alias("day"))
        .agg(
            F.count_if(F.col("converted")).alias("converted"),
            F.count_if(~F.col("converted")).alias("failed"),
        )
    )


def status_by_site(ledger: DataFrame) -> DataFrame:
    """Converted and failed ids and their bytes per landing site."""
    return (
        id_status(ledger)
        .groupBy(site("path").alias("site"))
        .agg(
            F.count_if(F.col("converted")).alias("converted"),
            F.count_if(~F.col("converted")).alias("failed"),
            F.sum("bytes").alias("bytes"),
        )
    )


def landing_latency(appends: DataFrame) -> DataFrame:
    """Per site, how long files wait between delivery and their ledger row.

    ``appends`` are ledger rows with ``appended_at``. A file version waits
    until its first row, in whole seconds rounded down; a site clock that
    runs ahead gives a negative wait. Percentiles are waits that occur.
    """
    recorded = appends.groupBy("path", "modificationTime").agg(F.min("appended_at").alias("appended_at"))
    micros = F.unix_micros("appended_at") - F.unix_micros("modificationTime")
    waits = recorded.select(site("path").alias("site"), F.floor(micros / F.lit(1_000_000)).alias("seconds"))
    per_site = exact_quantiles(waits, ["site"], "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95})
    return per_site.select("site", F.col("rows").alias("files"), "median_seconds", "p95_seconds", F.col("largest").alias("max_seconds"))


def verify_record_ids(ledger: DataFrame) -> DataFrame:
    """Rows whose id differs from the id recomputed from time and path."""
    expected = record_id("modificationTime", "path")
    return (
        ledger.select("id", "path", "modificationTime", expected.alias("expected_id"))
        .where(F.col("id") != F.col("expected_id"))
        .distinct()
    )


def dest_collisions(ledger: DataFrame) -> DataFrame:
    """Report names claimed by two or more distinct source paths."""
    return (
        ledger.where(F.col("dest_path").isNotNull())
        .select("dest_path", "path")
        .distinct()
        .groupBy("dest_path")
        .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("n_paths") >= 2)
    )


def collision_overwrites(ledger: DataFrame) -> DataFrame:
    """Reports that the next source with the same report name overwrote.

    Reports of one name replace each other in order of their source's time,
    then path; a newer version of the same path is no collision.
    """
    order = Window.partitionBy("dest_path").orderBy("modificationTime", "path")
    reports = ledger.where(F.col("dest_path").isNotNull()).select("dest_path", "path", "modificationTime").distinct()
    return reports.select(
        "*",
        F.lead("path").over(order).alias("overwritten_by"),
        F.lead("modificationTime").over(order).alias("overwritten_time"),
    ).where(F.col("overwritten_by") != F.col("path"))


def lost_reports(appends: DataFrame) -> DataFrame:
    """Reports that another path's report of the same name replaced.

    ``appends`` are ledger rows with ``appended_at``, when the report was
    written. Each path counts at its latest report of a name; of reports
    written at the same time nobody can tell which one stands, so all are
    lost. Returns dest_path, path and modificationTime.
    """
    latest = F.max(F.struct("appended_at", "modificationTime"))
    reports = appends.where(F.col("dest_path").isNotNull()).groupBy("dest_path", "path").agg(latest.alias("v"))
    reports = reports.select("dest_path", "path", "v.*")
    # paths are counted per time first, so a name that very many share is no hot key
    newest = (
        reports.groupBy("dest_path", "appended_at")
        .agg(F.count("*").alias("paths"))
        .groupBy("dest_path")
        .agg(F.max(F.struct("appended_at", "paths")).alias("newest"))
    )
    stands = (F.col("appended_at") == F.col("newest.appended_at")) & (F.col("newest.paths") == 1)
    return reports.join(newest, "dest_path").where(~stands).select("dest_path", "path", "modificationTime")


def missing_sources(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger paths no longer anywhere in the landing folder."""
    landing_paths = files.select("path").distinct()
    return (
        ledger.join(landing_paths, on="path", how="left_anti")
        .groupBy("path")
        .agg(
            F.count_distinct("id").alias("ids"),
            F.max(F.col("dest_path").isNotNull()).alias("converted"),
        )
    )


def stale_reports(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Converted reports whose source path was later delivered again."""
    newest_converted = F.min_by(
        F.struct("modificationTime", "dest_path"),
        F.struct((-F.unix_micros("modificationTime")).alias("t"), F.col("dest_path")),
    )
    converted = (
        ledger.where(F.col("dest_path").isNotNull())
        .groupBy("path")
        .agg(newest_converted.alias("c"))
        .select(
            "path",
            F.col("c.modificationTime").alias("converted_time"),
            F.col("c.dest_path").alias("dest_path"),
        )
    )
    newest = files.groupBy("path").agg(F.max("modificationTime").alias("newest_time"))
    return (
        converted.join(newest, on="path", how="inner")
        .where(F.col("newest_time") > F.col("converted_time"))
        .select("path", "converted_time", "newest_time", "dest_path")
    )
