"""The whole conversion job as one Structured Streaming query.

``run_pipeline`` checks its settings, creates (and if asked, extends) the
ledger table, streams new workbook files from the landing folder, converts
them with the shuffle-free chain of ``gridpress.plans.conversion`` and
appends one ledger row per file exactly once. With the default
``available_now`` trigger it processes the backlog in micro-batches of at
most ``max_files_per_trigger`` files and stops by itself; the caller
blocks until then. The checkpoint remembers every path seen, so a rerun
only handles new paths and a crashed run resumes where it stopped.
``start_pipeline`` returns at once; ``sinks.ledger.read_progress`` shows how
far a run has come.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridpress.operators.layouts import FALLBACK_LAYOUT, Section, check_layout
from gridpress.plans.conversion import convert_workbooks, ledger_rows
from gridpress.session import file_stream_confs
from gridpress.sinks.files import Mount
from gridpress.sinks.ledger import append_once, create_ledger, evolve_ledger, read_ledger
from gridpress.sources.files import stream_files, workbooks_only


@dataclass
class PipelineSettings:
    """Everything one run needs; paths are plain paths or URIs."""

    source_path: str
    dest_path: str
    ledger_table: str
    worksheet_name: str = "Database"
    # None means the fallback layout; an empty layout gives an empty report body
    layout: Sequence[Section] | None = None
    checkpoint_path: str | None = None
    # None means 10,000 files
    max_files_per_trigger: int | None = None
    ledger_location: str | None = None
    source_mount: Mount | None = None
    dest_mount: Mount | None = None
    on_error: str = "record"
    naming: str = "stem"
    record_sheet: bool = False
    # Several runs may share a ledger; a named run marks its rows with its name.
    run_name: str | None = None
    adopt_ledger: bool = False
    # A micro-batch's files are listed again when its plan is built; up to
    # this many are listed on the driver, more by a Spark job. None means the
    # batch bound (max_files_per_trigger, else 10,000), which suits mounted
    # volumes; lower it for object stores with slow per-file calls.
    listing_threshold: int | None = None

    def problems(self) -> list[str]:
        out = []
        for name in ("source_path", "dest_path", "ledger_table", "worksheet_name"):
            value = getattr(self, name)
            if value is None or not str(value).strip():
                out.append(f"missing {name}")
        return out

    @property
    def checkpoint(self) -> str:
        if self.checkpoint_path and self.checkpoint_path.strip():
            return self.checkpoint_path
        return self.dest_path.rstrip("/") + "/checkpoints"

    @property
    def commits_dir(self) -> str:
        """Where the appended micro-batches are noted, with their progress."""
        return f"{_physical(self.checkpoint, self.dest_mount)}/ledger_commits"


def _physical(path: str, mount: Mount | None) -> str:
    return mount.to_physical(path) if mount else path


def _hadoop_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def conversion_stream(
    spark: SparkSession,
    s: PipelineSettings,
    layout: Sequence[Section],
    known_paths: DataFrame | None = None,
) -> DataFrame:
    """Ledger rows for each new workbook file of the landing folder.

    ``known_paths`` (a static table of paths) are dropped before anything
    is decoded or written.
    """
    files = workbooks_only(
        stream_files(spark, s.source_path, s.max_files_per_trigger, mount=s.source_mount)
    )
    if known_paths is not None:
        files = files.join(known_paths, on="path", how="left_anti")
    converted = convert_workbooks(
        files, layout, s.dest_path, s.worksheet_name, s.dest_mount, s.on_error, s.naming
    )
    rows = ledger_rows(converted)
    if s.record_sheet:
        rows = rows.withColumn("sheet", F.lit(s.worksheet_name))
    if s.run_name is not None:
        rows = rows.withColumn("run_name", F.lit(s.run_name))
    return rows


def start_pipeline(spark: SparkSession, s: PipelineSettings) -> StreamingQuery:
    """Start the job over what the folder holds now; it stops by itself.

    Refuses to start on missing settings, an invalid layout, or an existing
    ledger paired with a new checkpoint (that pairing would reconvert old
    files), unless ``adopt_ledger`` is set: then paths the ledger holds when
    the run starts are dropped from the stream before conversion (a
    stream-static anti-join), so their files are neither decoded nor
    rewritten. For a named run only its own rows of the ledger count.
    Hold ``file_stream_confs`` until the query ends, or listing is slow.
    """
    problems = s.problems()
    if problems:
        raise ValueError(f"refusing to start: {problems[0]}")
    layout = check_layout(FALLBACK_LAYOUT if s.layout is None else s.layout)

    ledger = create_ledger(spark, s.ledger_table, s.ledger_location)
    if s.record_sheet:
        ledger = evolve_ledger(spark, s.ledger_table, {"sheet": "STRING"})
    if s.run_name is not None:
        ledger = evolve_ledger(spark, s.ledger_table, {"run_name": "STRING"}).where(F.col("run_name") == s.run_name)
    checkpoint = _physical(s.checkpoint, s.dest_mount)
    fresh = not _hadoop_exists(spark, f"{checkpoint}/offsets")
    if fresh and not s.adopt_ledger and ledger.limit(1).count() > 0:
        raise ValueError(
            "refusing to start: the ledger has rows but the checkpoint is new; "
            "reset both together or set adopt_ledger"
        )
    table, commits_dir = s.ledger_table, s.commits_dir
    known = ledger.select("path").distinct() if s.adopt_ledger else None

    def append(batch: DataFrame, batch_id: int) -> None:
        append_once(spark, table, batch, batch_id, commits_dir)

    rows = conversion_stream(spark, s, layout, known)
    return (
        rows.writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_pipeline(spark: SparkSession, s: PipelineSettings) -> DataFrame:
    """Run the job to completion; returns the ledger table as read after it."""
    with file_stream_confs(spark, s.max_files_per_trigger, s.listing_threshold):
        start_pipeline(spark, s).awaitTermination()
    return read_ledger(spark, s.ledger_table)
