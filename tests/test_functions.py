"""Scalar column functions, including time-zone independence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gridpress.functions import (
    column_width,
    error_reason,
    escape_markup,
    file_stem,
    output_path,
    record_id,
    site,
    strip_scheme,
    utc_date,
)


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_record_id_is_time_zone_free(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        row = spark.sql(
            "select timestamp'2024-01-02 03:04:05.12 UTC' as t, 'file:/in/a.xlsx' as p, "
            "timestamp'2024-01-02 23:30:00 UTC' as late"
        ).select(record_id("t", "p").alias("id"), utc_date("late").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.id == "049892824f1dd0f0ca0184c174e92f47"
    assert str(row.d) == "2024-01-02"


def test_whole_second_ids_have_no_fraction(spark):
    row = spark.sql("select timestamp'2024-01-02 03:04:05 UTC' as t").select(
        record_id("t", F.lit("p")).alias("id")
    ).first()
    import hashlib

    assert row.id == hashlib.md5(b"2024-01-02 03:04:05|p").hexdigest()


@pytest.mark.parametrize(
    "path, stem, dest",
    [
        ("file:/in/a.b.xlsx", "a.b", "/out/reports/a.b.pdf"),
        ("file:/in/~$x.xlsx", "~$x", "/out/reports/~$x.pdf"),
        ("/x/.hidden", ".hidden", "/out/reports/.hidden.pdf"),
        ("/x/noext", "noext", "/out/reports/noext.pdf"),
        ("/x/50% yield (1).xlsm", "50% yield (1)", "/out/reports/50% yield (1).pdf"),
    ],
)
def test_stems_and_destinations(spark, path, stem, dest):
    row = spark.createDataFrame([(path,)], "p string").select(
        file_stem("p").alias("s"), output_path("p", "/out/reports/").alias("d")
    ).first()
    assert (row.s, row.d) == (stem, dest)


def test_scalar_helpers(spark):
    row = spark.createDataFrame(
        [("file:/landing/site_birch/2025/a.xlsx", "a<b & c>", " sheet_not_found : x", 7)],
        "p string, t string, e string, n int",
    ).select(
        strip_scheme("p").alias("local"),
        strip_scheme(F.lit("/x/file:y")).alias("inner"),
        site("p").alias("site"),
        escape_markup("t").alias("esc"),
        error_reason("e").alias("reason"),
        column_width("n").alias("w"),
        column_width(F.lit(0)).alias("w0"),
    ).first()
    assert row.local == "/landing/site_birch/2025/a.xlsx"
    assert row.inner == "/x/file:y"
    assert row.site == "site_birch"
    assert row.esc == "a&lt;b &amp; c&gt;"
    assert row.reason == "sheet_not_found"
    assert (row.w, row.w0) == (85, 600)
