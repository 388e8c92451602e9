"""Splitting files into batches of nearly equal bytes.

Files stand in an order that looks random and depends on their paths alone.
Running sums of their lengths are cut at equal steps, so a batch exceeds its
share by less than its last file. The sums are taken over ranges of the
order first, and over files only within a range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The order is summed over this many ranges before files are looked at.
RANGES = 1 << 14


def _ranges(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The files with their place in the order, and the bytes before each range.

    The second table has ``RANGES`` rows at most.
    """
    order = F.xxhash64("path")
    placed = files.withColumn("_order", order).withColumn("_range", F.pmod(F.col("_order"), F.lit(RANGES)))
    sums = placed.groupBy("_range").agg(F.sum("length").alias("_bytes"))
    everything = Window.partitionBy(F.lit(1))
    before = F.sum("_bytes").over(everything.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sums.select("_range", F.coalesce(before, F.lit(0)).alias("_start"), F.sum("_bytes").over(everything).alias("_all"))
    return placed, starts


def _batch(start: Column, batches: int) -> Column:
    """The batch, from 0, in which a byte falls."""
    share = F.floor(start.cast("decimal(38,0)") * batches / F.greatest("_all", F.lit(1)))
    return F.least(share, F.lit(batches - 1)).cast("int")


def balanced_batches(files: DataFrame, batches: int) -> DataFrame:
    """Add ``batch``, 1 to ``batches``, to rows with ``path`` and ``length``.

    The lengths in a batch add up to at most an equal share of all bytes plus
    the largest file. The same rows give the same batches in whatever order
    they are stored; rows equal in path and length are interchangeable.
    """
    placed, starts = _ranges(files)
    within = Window.partitionBy("_range").orderBy("_order", "path", "length").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("length").over(within), F.lit(0))
    return placed.join(F.broadcast(starts), "_range").select(*files.columns, (_batch(start, batches) + 1).alias("batch"))


def spread_by_bytes(files: DataFrame, tasks: int) -> DataFrame:
    """The same rows in ``tasks`` partitions of nearly equal bytes.

    Whole ranges of the order go to one task, so file contents move once. A
    task exceeds its share by less than one range: a small part of all
    bytes, or a single large file.
    """
    placed, starts = _ranges(files)
    spread = placed.join(F.broadcast(starts), "_range").repartitionById(tasks, _batch(F.col("_start"), tasks))
    return spread.select(*files.columns)
