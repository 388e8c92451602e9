"""Decoding workbooks into a cell table as they arrive.

New workbook files stream from the landing folder through the flat
decoder and are appended to a parquet cell table by Spark's file sink,
whose commit log makes each micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpress.functions import record_id
from gridpress.session import file_stream_confs
from gridpress.sinks.files import Mount
from gridpress.sources.files import stream_files, workbooks_only
from gridpress.sources.workbooks import workbook_cells

CELL_COLUMNS = ("book_id", "path", "sheet", "row", "col", "kind", "text", "num", "ts", "error")


def cell_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    mount: Mount | None = None,
) -> DataFrame:
    """Typed cells of each newly arriving workbook (failures as error rows)."""
    files = workbooks_only(stream_files(spark, source, max_files_per_trigger, mount=mount))
    files = files.withColumn("book_id", record_id("modificationTime", "path"))
    cells = workbook_cells(files, keep=("book_id", "path", "modificationTime", "length"))
    return cells.select(*CELL_COLUMNS)


def stream_workbook_cells(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    mount: Mount | None = None,
) -> DataFrame:
    """Append the cells of every new workbook to the table at ``out`` and
    return the table once the backlog is processed."""
    with file_stream_confs(spark, max_files_per_trigger):
        query = (
            cell_stream(spark, source, max_files_per_trigger, mount)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return spark.read.parquet(out)
