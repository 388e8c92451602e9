"""Checks of configured runs before a conversion job starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridpress.operators.layouts import validate_layouts

REQUIRED_SETTINGS = ("source_path", "dest_path", "ledger_table", "worksheet_name")


def is_missing(c: F.Column) -> F.Column:
    """Null, empty or only white space."""
    return c.isNull() | c.rlike(r"^\s*$")


def default_checkpoint(checkpoint_path: F.Column, dest_path: F.Column) -> F.Column:
    """The configured checkpoint, else '<dest_path>/checkpoints'."""
    return F.when(~is_missing(checkpoint_path), checkpoint_path).when(
        ~is_missing(dest_path), F.concat(dest_path, F.lit("/checkpoints"))
    )


def validate_settings(settings: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per run: ``valid``, the first ``problem`` and the checkpoint.

    A missing layout is allowed and means the fallback layout; sheet-name
    case is not checked. Both inputs are small configuration tables.
    """
    per_layout = (
        validate_layouts(layouts)
        .groupBy("layout")
        .agg(F.min(F.col("valid").cast("int")).alias("all_valid"))
    )
    s = settings.join(per_layout, on="layout", how="left")
    layout_missing = is_missing(F.col("layout"))
    problem = F.lit(None).cast("string")
    checks = [
        (is_missing(F.col(name)), f"missing {name}") for name in REQUIRED_SETTINGS
    ] + [
        (~layout_missing & F.col("all_valid").isNull(), "unknown layout"),
        (~layout_missing & (F.col("all_valid") == 0), "bad layout"),
    ]
    expr = None
    for cond, text in checks:
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    problem = expr
    return s.select(
        "run_name",
        problem.isNull().alias("valid"),
        problem.alias("problem"),
        default_checkpoint(F.col("checkpoint_path"), F.col("dest_path")).alias("checkpoint"),
    )
