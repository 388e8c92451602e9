"""Dealing documents into shards that all match the mixture of sources.

Rows are shuffled by a seeded hash within their source, and ranked. A row's
fractional rank says how far through its source it stands, so sorting by it
interleaves all sources in proportion. The sorted rows are cut into shards
of equal counts. Both rankings count over hash or fraction ranges first, so
no source and no shard has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name

#: Ranges over which rows are counted before they are numbered.
RANGE_BITS = 14


def interleave_shards(
    docs: DataFrame, shards: int, key: Column, order: Sequence[str], source: str = "source", apart: int = 1
) -> DataFrame:
    """Assign each row a shard (0 to ``shards`` - 1) and a slot within it.

    ``key`` is a long that looks random and depends on the row alone;
    ``order`` names columns that break its ties. Shard counts differ by one
    at most, slots are gapless from 0, and each shard holds every source in
    proportion. Rows equal in all of these are interchangeable. A null
    source is a source of its own. Rows that follow each other in their
    source's order, as repeated rows do, are dealt to ``apart`` stretches of
    it in turn: up to so many copies of a row stand far from each other, in
    shards of their own if there are at least four times as many. Adds ``shard`` and ``slot`` (renamed
    with trailing underscores if taken); an empty frame stays empty.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    k, g, r, n, f, b = (fresh_name(docs, x) for x in ("_key", "_group", "_range", "_rank", "_fraction", "_band"))
    before, total, rows = (fresh_name(docs, x) for x in ("_before", "_total", "_rows"))
    # In a struct, a null source equals itself, so ranking and join agree on
    # their keys and the documents are shuffled once for both.
    keyed = docs.select(*own, key.alias(k), F.struct(F.col(f"`{source}`").alias("source")).alias(g))
    keyed = keyed.withColumn(r, F.shiftright(k, 64 - RANGE_BITS))

    counts = keyed.groupBy(g, r).agg(F.count("*").alias(rows))
    by_source = Window.partitionBy(g)
    offsets = counts.select(
        g,
        r,
        (F.sum(rows).over(by_source.orderBy(r).rowsBetween(Window.unboundedPreceding, 0)) - F.col(rows)).alias(before),
        F.sum(rows).over(by_source).alias(total),
    )
    ties = [F.col(f"`{c}`") for c in order]
    within = Window.partitionBy(g, r).orderBy(k, *ties)
    # the source's order is read row by row from a table of ``apart`` columns
    # and written column by column; the first columns may have a row more
    rank, column = F.col(n) + F.col(before) - 1, (F.col(n) + F.col(before) - 1) % apart
    full, longer = F.floor(F.col(total) / apart), F.col(total) % apart
    dealt = column * full + F.least(column, longer) + F.floor(rank / apart)
    ranked = (
        keyed.withColumn(n, F.row_number().over(within))
        .join(offsets, [g, r])
        .select(
            *own,
            k,
            (((dealt if apart > 1 else rank) + F.lit(0.5)) / F.col(total)).alias(f),
        )
        .withColumn(b, F.floor(F.col(f) * (1 << RANGE_BITS)))
    )

    bands = ranked.groupBy(b).agg(F.count("*").alias(rows))
    everything = Window.partitionBy(F.lit(1))
    starts = bands.select(
        b,
        (F.sum(rows).over(everything.orderBy(b).rowsBetween(Window.unboundedPreceding, 0)) - F.col(rows)).alias(before),
        F.sum(rows).over(everything).alias(total),
    )
    position = F.row_number().over(Window.partitionBy(b).orderBy(f, F.col(f"`{source}`").asc_nulls_last(), k, *ties)) - 1
    shard, slot = fresh_name(docs, "shard"), fresh_name(docs, "slot")
    placed = ranked.withColumn(n, position).join(starts, b)
    at = fresh_name(docs, "_position")
    cut = f"({at} * {int(shards)} div {total})"
    return placed.withColumn(at, F.col(n) + F.col(before)).select(
        *own,
        F.expr(cut).cast("int").alias(shard),
        # a shard starts at the first position that falls into it
        F.expr(f"{at} - ({cut} * {total} + {int(shards) - 1}) div {int(shards)}").cast("long").alias(slot),
    )
