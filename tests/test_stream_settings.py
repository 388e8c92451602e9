"""What a run over a large folder must not let grow with the folder."""

from __future__ import annotations

import glob
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F
from test_conversion import GOOD, T0, _write

from gridpress.session import file_stream_confs
from gridpress.sinks.files import Mount
from gridpress.streaming.pipeline import PipelineSettings, run_pipeline


def folder_run(table: str, files: int, **more) -> tuple[str, PipelineSettings]:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(files):
        _write(root, f"landing/{i}.xlsx", GOOD, T0)
    mount = Mount("/out", f"{root}/out")
    return root, PipelineSettings(f"file:{root}/landing", "/out", table, ledger_location=f"file:{root}/ledger", dest_mount=mount, **more)


def test_appends_leave_no_folders_behind(spark):
    root, s = folder_run("ledger_tidy", 2, max_files_per_trigger=1)
    assert run_pipeline(spark, s).count() == 2
    assert glob.glob(f"{root}/ledger/_appends/*") == []


def test_python_gets_file_contents_in_small_batches(spark):
    files = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("content"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    with file_stream_confs(spark):
        assert files.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] < 8 << 20
