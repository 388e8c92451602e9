"""Mixing sources to target weights, with DataFrame operations only.

Documents get hash-random keys. Within each source, in key order, prefix
sums of token counts find where the source's budget ends: everything before
that key is taken once more than what lies behind it. The prefix sums are
taken over key ranges first and over documents only inside the range that
holds the cut, so a source of any size is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name
from gridpress.llm.tables import stored

#: Key ranges per source are numbered by the key's leading bits.
RANGE_BITS = 14


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Target tokens of each source.

    ``sizes`` has one row per source (source, source_size). Sources in code
    point order, null last, get the weights in turn. Together they get
    ``share`` of all tokens, each at most ``max_epochs`` times its own; what
    exceeds that goes to the others by weight. One row per source stands in
    one task here, never one per document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    everything = Window.partitionBy(F.lit(1))
    weighed = sizes.select(
        "source",
        "source_size",
        F.get(F.array(*[F.lit(float(x)) for x in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_epochs)).alias("most"),
        (F.sum("source_size").over(everything) * float(share)).alias("budget"),
    )
    # Sources that reach their limit first come first. Before each, the
    # level is what a unit of weight gets from the budget still left.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    final = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full") | final.isNull(), F.col("most")).otherwise(final * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    key: Column,
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.0,
    max_epochs: float = 3.0,
) -> DataFrame:
    """How much of each document the mixture takes.

    ``size`` is a document's token count, ``key`` a long that looks random
    and depends on the document alone. Returns all rows with a struct
    ``mixture`` (renamed with trailing underscores if taken): size,
    source_size, target, taken (tokens, repeats counted). A source's taken
    tokens add up to its target, up to rounding; the document at the cut is
    taken in part. A null source is a source of its own. Documents of size
    0 take 0, and rows that share a key at the cut share what is left.
    """
    sized = docs.select(F.col(f"`{source}`").alias("source"), size.alias("size"), key.alias("key"))
    # read twice below; three numbers a row are stored, so each text is only
    # counted here and where the result is put together
    sized = stored(sized.withColumn("range", F.shiftright("key", 64 - RANGE_BITS)), "mixture-sizes")
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    targets = targets.withColumn("epochs", epochs).withColumn("rest", budget - epochs * F.col("source_size"))

    same_source = F.col("r.source").eqNullSafe(F.col("t.source"))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = ranges.withColumn("end", F.sum("size").over(by_range))
    cut_range = (
        ends.alias("r")
        .join(targets.alias("t"), same_source)
        .where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("size") <= F.col("rest")))
        .select("t.*", "range", (F.col("rest") - F.col("end") + F.col("size")).alias("left"))
    )
    tied = sized.groupBy("source", "range", "key").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    by_key = Window.partitionBy("c.source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        tied.alias("d")
        .join(cut_range.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & (F.col("d.range") == F.col("c.range")))
        .withColumn("end", F.sum("size").over(by_key))
        .where((F.col("end") > F.col("left")) & (F.col("end") - F.col("size") <= F.col("left")))
        .select(
            F.col("c.source").alias("source"),
            F.col("key").alias("cut"),
            F.floor((F.col("left") - F.col("end") + F.col("size")) / F.col("rows")).cast("long").alias("part"),
        )
    )
    plan = (
        targets.alias("r")
        .join(cuts.alias("t"), same_source, "left")
        .select("r.source", "source_size", "target", "epochs", "cut", "part")
    )
    # One row per source. Written first, its size is known when the join is
    # planned, and documents need not move to meet it unless it is large.
    plan = stored(plan, "mixture-plan")
    name = fresh_name(docs, "mixture")
    k, n = fresh_name(docs, "_key"), fresh_name(docs, "_size")
    left = docs.select(*[F.col(f"`{c}`") for c in docs.columns], key.alias(k), size.alias(n)).alias("d")
    once_more = F.when(F.col(k) < F.col("p.cut"), F.col(n)).when(F.col(k) == F.col("p.cut"), F.col("p.part")).otherwise(0)
    return left.join(plan.alias("p"), F.col(f"d.`{source}`").eqNullSafe(F.col("p.source")), "left").select(
        *[F.col(f"d.`{c}`") for c in docs.columns],
        F.struct(
            F.col(n).alias("size"),
            F.col("p.source_size").alias("source_size"),
            F.col("p.target").alias("target"),
            (F.col(n) * F.col("p.epochs") + once_more).alias("taken"),
        ).alias(name),
    )
