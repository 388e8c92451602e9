"""Running totals over tables read as streams.

Both jobs keep their totals in Spark's state store, so they survive a
restart from the checkpoint, and both emit the complete result after each
micro-batch, overwriting a small output table; the result therefore never
depends on how rows were split into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.functions import site
from gridpress.session import fresh_dir


def stream_parquet(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A folder of parquet files read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_path(tables_dir: str, name: str) -> str:
    """Where a stream finds a table that is one file or a folder of them.

    Spark takes a plain path as the root of partition folders, which a file
    is not; written as a pattern, the path may be either.
    """
    return f"{tables_dir}/{name}.parque[t]"


def ledger_status_totals(ledger_stream: DataFrame) -> DataFrame:
    """Ledger rows and bytes per outcome, every row counting."""
    status = F.when(F.col("dest_path").isNotNull(), F.lit("converted")).otherwise(F.lit("failed"))
    return ledger_stream.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("length").alias("bytes")
    )


def arrivals_by_site(files_stream: DataFrame) -> DataFrame:
    """File arrivals, bytes and newest time per landing site."""
    return files_stream.groupBy(site("path").alias("site")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.max("modificationTime").alias("newest"),
    )


def run_totals(totals: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregate over what is available now, keeping the
    latest complete result at ``out``; returns that result."""
    spark = totals.sparkSession

    def publish(batch: DataFrame, _batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


LEDGER_STREAM_SCHEMA = (
    "id STRING, path STRING, modificationTime TIMESTAMP, dest_path STRING, length BIGINT, error STRING"
)
FILES_STREAM_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT"


def stream_status_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running ledger totals per outcome, the ledger table read as a stream."""
    root = out or fresh_dir(spark, "status-totals")
    ledger = stream_parquet(spark, table_path(tables_dir, "conversion_ledger"), LEDGER_STREAM_SCHEMA)
    return run_totals(ledger_status_totals(ledger), f"{root}/result", f"{root}/checkpoint")


def stream_arrivals_by_site(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Running arrivals per site, the delivered-file table read as a stream
    (file contents are pruned from the scan)."""
    root = out or fresh_dir(spark, "site-arrivals")
    files = stream_parquet(spark, table_path(tables_dir, "landing_files"), FILES_STREAM_SCHEMA)
    return run_totals(arrivals_by_site(files), f"{root}/result", f"{root}/checkpoint")
