"""How filters interact: what every order of applying them removes, and where.

A document's failures form a mask with one bit per filter. In a given order
it is removed by the first filter of its mask. All orders that start with
the same filters stand next to each other in lexicographic order, so one
mask's removals at one step cover whole intervals of order numbers. Counts
are added where an interval starts and taken away where it ends; running
sums over the order numbers then give every order's totals at once. The
documents are read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name, words

#: Filters of ``document_failures`` in bit order: few words, few different
#: words, many capitals, a special character, a repeated text.
FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")


def text_failures(own_words: Column, text: Column) -> Column:
    """Mask of the filters that look at one text only."""
    n = F.size(own_words).cast("long")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = (
        n < 50,
        F.size(F.array_distinct(own_words)).cast("long") * 100 < n * 65,
        capitals.cast("long") * 100 > F.length(text) * 5,
        text.rlike("[#$%&*|]"),
    )
    return sum((F.when(x, 1 << bit).otherwise(0) for bit, x in enumerate(fails)), F.lit(0))


def document_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents per part and failure mask: (part, mask, docs, good, toxic).

    ``docs`` has doc_id, text and the column ``part``, ``labels`` has doc_id,
    quality and toxic; ``good`` and ``toxic`` count documents labelled 1. A
    null text is empty, a null part is an empty string. Of equal texts the
    one with the smallest doc_id is no repeat; a null doc_id comes last, and
    of rows that also share the doc_id one is no repeat. Equal texts are
    counted where they lie before they meet, so copies need not gather.
    """
    w = fresh_name(docs, "_words")
    text = F.coalesce("text", F.lit(""))
    # the words are a column of their own, so each text is split once
    judged = docs.select("doc_id", text.alias("text"), F.coalesce(part, F.lit("")).alias("part"), words(text).alias(w)).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), text_failures(F.col(w), F.col("text")).alias("mask")
    )
    flags = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )
    kind = ["part", "mask", "good", "toxic"]
    alike = (
        judged.join(flags, "doc_id", "left")
        .fillna(0, ["good", "toxic"])
        .groupBy("digest", *kind)
        .agg(F.count("*").alias("docs"), F.min(F.struct(F.isnull("doc_id"), "doc_id")).alias("first"))
    )
    place = F.row_number().over(Window.partitionBy("digest").orderBy("first", *kind))
    original = F.when(place == 1, 1).otherwise(0)
    split = alike.withColumn("originals", original).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("mask"), F.col("originals").cast("long").alias("docs")),
            F.struct((F.col("mask") + DUPLICATE).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")),
        )),
    )
    return split.where(F.col("docs") > 0).groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"),
        F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"),
    )


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """Where each mask is removed: (mask, step, first order, order behind the last).

    Orders are numbered lexicographically; a beginning's first order follows
    from its Lehmer code, the count of smaller filters not yet used.
    """
    out = []
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for start in permutations(range(filters), step):
            code = [sum(f < x for f in range(filters) if f not in start[:i]) for i, x in enumerate(start)]
            first = sum(digit * factorial(filters - 1 - i) for i, digit in enumerate(code))
            passed = sum(1 << f for f in start[:-1])
            out += [
                (mask, step, first, first + width)
                for mask in range(1 << filters)
                if mask >> start[-1] & 1 and not mask & passed
            ]
    return out


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, per part.

    ``failures`` has (part, mask, docs, good, toxic), one row per part and
    mask. Returns for each part, ``filter_order`` and ``step``: the step's
    ``filter`` and the documents kept after it, removed by it, redundant
    (failing it but removed before), unique_fails (failing nothing else),
    good_lost, toxic_lost, and shapley, the filter's removals summed over
    all orders. No failures, no rows. The tables of orders and intervals
    depend on the number of filters alone, which should stay small.
    """
    spark = failures.sparkSession
    n, counts = len(filters), ["docs", "good", "toxic"]
    orders = spark.createDataFrame(
        [(rank, "".join(o), i + 1, f) for rank, o in enumerate(permutations(filters)) for i, f in enumerate(o)],
        "rank int, filter_order string, step int, filter string",
    )
    edges = spark.createDataFrame(
        [x for mask, step, a, b in removal_intervals(n) for x in ((mask, step, a, 1), (mask, step, b, -1))],
        "mask int, step int, rank int, sign int",
    )
    changes = failures.join(F.broadcast(edges), "mask").select(
        "part", "step", "rank", *[(F.col("sign") * F.col(c)).alias(c) for c in counts]
    )
    parts = failures.groupBy("part").agg(F.sum("docs").alias("all_docs"))
    still = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"), *[F.lit(0).alias(c) for c in counts]
    )
    onward = Window.partitionBy("part", "step").orderBy("rank")
    removed = changes.union(still).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in counts])
    removed = removed.select("part", "step", "rank", *[F.sum(c).over(onward).alias(c) for c in counts])

    fails = F.array(*[
        F.struct(
            F.lit(f).alias("filter"),
            F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("docs")).otherwise(0).alias("fails"),
            F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0).alias("unique_fails"),
        )
        for i, f in enumerate(filters)
    ])
    by_filter = failures.select("part", F.inline(fails)).groupBy("part", "filter").agg(
        F.sum("fails").alias("fails"), F.sum("unique_fails").alias("unique_fails")
    )
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return (
        removed.join(F.broadcast(orders), ["rank", "step"])
        .join(by_filter, ["part", "filter"])
        .join(parts, "part")
        .select(
            "part", "filter_order", "step", "filter",
            (F.col("all_docs") - F.sum("docs").over(so_far)).alias("kept"),
            F.col("docs").alias("removed"),
            (F.col("fails") - F.col("docs")).alias("redundant"),
            "unique_fails",
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )
