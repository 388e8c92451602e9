"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: ``rows``, ``smallest``, ``largest`` and the named quantiles.

    A quantile q is the smallest value that at least a share q of the group's
    values do not exceed, so it is always a value that occurs. Null values
    are left out; a null key is a group of its own. Equal values are counted
    before they meet, so a group's running count passes over its distinct
    values only.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    ranked = counted.withColumn("_upto", F.sum("_n").over(group.orderBy(value))).withColumn("_all", F.sum("_n").over(group))
    return ranked.groupBy(*keys).agg(
        F.sum("_n").alias("rows"),
        F.min(value).alias("smallest"),
        F.max(value).alias("largest"),
        # whole numbers, so that no rounding moves a quantile
        *[
            F.min(F.when(F.col("_upto") * 10_000 >= F.col("_all") * round(q * 10_000), F.col(value))).alias(name)
            for name, q in quantiles.items()
        ],
    )
