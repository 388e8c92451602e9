"""Contents of chosen versions, and reports that others of the same name replaced."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from gridpress.operators.ledger import lost_reports
from gridpress.operators.layouts import STANDARD_LAYOUT
from gridpress.operators.versions import likely_rows, with_contents
from gridpress.plans import jobs
from test_conversion import  SCHEMA

T0 = dt.datetime(2024, 1, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_only_chosen_contents_come_along(spark):
    rows = [(f"p{i}", at(i % 3), i, bytearray(b"%d" % i)) for i in range(3000)]
    files = spark.createDataFrame(rows + rows[:500], SCHEMA).repartition(4)
    wanted = files.where("length % 100 = 7").select("path", "modificationTime", "length").distinct()
    assert likely_rows(files, wanted).count() in range(35, 45)
    found = with_contents(wanted, files, few=True).collect()
    assert sorted((r["length"], bytes(r["content"])) for r in found) == [(i, b"%d" % i) for i in range(7, 3000, 100)]
    assert sorted(map(tuple, with_contents(wanted, files).collect())) == sorted(map(tuple, found))
    assert with_contents(wanted.limit(0), files, few=True).count() == 0


def test_contents_move_only_after_versions_are_chosen(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        files = spark.read.parquet(f"{sf001}/landing_files.parquet")
        ledger = spark.read.parquet(f"{sf001}/conversion_ledger.parquet")
        plan = jobs.retry_failed(ledger, files, STANDARD_LAYOUT, "/o")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # below every exchange of contents the rows have met the filter of chosen versions
    lines = plan.split("\n")
    scans = [i for i, line in enumerate(lines) if "FileScan" in line and "content" in line.split("ReadSchema")[1]]
    assert len(scans) == 1
    above = [line for line in lines[: scans[0]] if re.search(r"Exchange hashpartitioning|BroadcastHashJoin", line)]
    assert "BroadcastHashJoin" in above[-1]
