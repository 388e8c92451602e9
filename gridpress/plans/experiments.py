"""Jobs that collect typed facts from the archive of decoded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.operators import experiments as ops
from gridpress.operators.quantiles import exact_quantiles
from gridpress.plans.sheet_reports import DEFAULT_SHEET, write_table
from gridpress.session import fresh_dir
from gridpress.sources.tables import read_table


def experiment_register(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One typed row per experiment, from each workbook's information block.

    Written under ``out``: ``register``, which is returned, and ``misfits``,
    the values that do not fit their column.
    """
    root = out or fresh_dir(spark, "experiments")
    books, cells = (read_table(spark, tables_dir, t) for t in ("decoded_books", "sheet_cells"))
    values = write_table(ops.experiment_values(books, cells, DEFAULT_SHEET), f"{root}/values")
    ops.misfits(values).write.parquet(f"{root}/misfits")
    return write_table(ops.register(values), f"{root}/register")


def results_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results measured per project and unit: how many, from how many
    workbooks, and their lowest, median and highest value."""
    books, cells = (read_table(spark, tables_dir, t) for t in ("decoded_books", "sheet_cells"))
    found = write_table(ops.measured_results(books, cells, DEFAULT_SHEET), fresh_dir(spark, "results"))
    keys = ["project", "unit"]
    # counted per workbook first, so that no group's paths are gathered
    workbooks = found.groupBy(*keys, "path").count().groupBy(*keys).agg(F.count("*").alias("workbooks")).alias("w")
    values = exact_quantiles(found, keys, "value", {"median": 0.5}).alias("v")
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"v.{k}")) for k in keys]
    return values.join(workbooks, same[0] & same[1]).select(
        "v.project", "v.unit", "workbooks", F.col("rows").alias("results"), F.col("smallest").alias("lowest"), "median",
        F.col("largest").alias("highest"),
    )
