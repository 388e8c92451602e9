"""Carrying out the runs of a settings table, each over its own folder.

Every valid run is a streaming query of its own, with its own sheet, layout,
destination, ledger and checkpoint, so no run skips a file because another
one has read it. Runs that may share a ledger mark their rows with their
name. A run that must not start, or fails, does not stop the others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from functools import reduce
from urllib.parse import quote

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpress.operators.layouts import Section, valid_layouts
from gridpress.operators.settings import validate_settings
from gridpress.session import file_stream_confs
from gridpress.sinks.files import Mount
from gridpress.sinks.ledger import read_ledger
from gridpress.streaming.pipeline import PipelineSettings, start_pipeline

OUTCOME_SCHEMA = "run_name string, ledger_table string, problem string"


def run_settings(
    run: Row, layouts: dict[str, Sequence[Section]], source_mount: Mount | None = None, dest_mount: Mount | None = None, **more
) -> PipelineSettings:
    """Pipeline settings of one row of the settings table.

    The checkpoint lies in a folder of the run's own, below the configured
    or default one. A blank layout means the fallback layout.
    """
    named = (run["layout"] or "").strip()
    base = PipelineSettings(
        run["source_path"], run["dest_path"], run["ledger_table"], checkpoint_path=run["checkpoint_path"]
    )
    return PipelineSettings(
        source_path=source_mount.to_physical(run["source_path"]) if source_mount else run["source_path"],
        dest_path=run["dest_path"].rstrip("/"),
        ledger_table=run["ledger_table"],
        worksheet_name=run["worksheet_name"],
        layout=layouts[run["layout"]] if named else None,
        checkpoint_path=f"{base.checkpoint.rstrip('/')}/{quote(run['run_name'], safe='')}",
        source_mount=source_mount,
        dest_mount=dest_mount,
        run_name=run["run_name"],
        **more,
    )


def run_configured(
    spark: SparkSession,
    settings: DataFrame,
    layouts: DataFrame,
    source_mount: Mount | None = None,
    dest_mount: Mount | None = None,
    at_once: int = 4,
    **more,
) -> DataFrame:
    """Carry out every valid run of ``settings``, up to ``at_once`` together.

    Both tables are configuration written by hand, one row per run and per
    section, and are read on the driver. ``more`` are settings that all runs
    share, such as ``max_files_per_trigger``. Returns one row per run:
    run_name, ledger_table and ``problem``, which says why a run was refused
    or failed and is null for a run that finished. A rerun converts only
    files that have arrived since.
    """
    known = valid_layouts(layouts)
    refused = {r["run_name"]: r["problem"] for r in validate_settings(settings, layouts).collect()}
    outcomes: dict[str, tuple[str | None, str | None]] = {}
    running: deque[tuple[str, str, StreamingQuery]] = deque()

    def finish() -> None:
        name, table, query = running.popleft()
        try:
            query.awaitTermination()
            outcomes[name] = table, None
        except PySparkException as e:
            outcomes[name] = table, f"failed: {e}"

    with file_stream_confs(spark, more.get("max_files_per_trigger"), more.get("listing_threshold")):
        for run in settings.orderBy("run_name").collect():
            name, table = run["run_name"], run["ledger_table"]
            outcomes[name] = table, refused[name]
            if refused[name] is not None:
                continue
            if len(running) == at_once:
                finish()
            try:
                query = start_pipeline(spark, run_settings(run, known, source_mount, dest_mount, **more))
                running.append((name, table, query))
            except (PySparkException, ValueError) as e:
                outcomes[name] = table, f"not started: {e}"
        while running:
            finish()
    return spark.createDataFrame([(name, *found) for name, found in sorted(outcomes.items())], OUTCOME_SCHEMA)


def converted_by_runs(spark: SparkSession, outcomes: DataFrame) -> DataFrame:
    """The ledger rows of all runs that finished, with their run_name."""
    finished = outcomes.where(F.col("problem").isNull()).collect()
    if not finished:
        raise ValueError("no run finished")
    return reduce(
        DataFrame.unionByName,
        [
            read_ledger(spark, r["ledger_table"])
            .where(F.col("run_name") == r["run_name"])
            .select("run_name", "id", "path", "modificationTime", "dest_path", "length", "error")
            for r in finished
        ],
    )
