"""Near-duplicate documents by compressed MinHash registers.

A document is the set of its distinct word shingles. For each register the
set's smallest hash is kept as a leading-zero count with ten mantissa bits.
Bands of registers bring similar sets together; within such a cluster,
register agreement, corrected for chance collisions, chooses the pairs
whose full sets are compared. Only those exact comparisons make links.

Documents with equal sets are one from the start, so thousands of copies
cost one comparison. Clusters are searched outward from linked documents:
each newly linked one is compared only with those not reached yet, so no
list of all pairs ever exists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name
from gridpress.llm.components import connected_components
from gridpress.llm.hashing import Words, mix, word_blocks
from gridpress.llm.tables import stored
from gridpress.session import ship_package

MANTISSA_BITS = 10
#: Registers of different sets agree by chance about this often.
CHANCE = 2.0 ** -(MANTISSA_BITS + 1)


@dataclass(frozen=True)
class Similarity:
    """Which sets are linked, and how they are found.

    words: length of a shingle; percent: least Jaccard similarity; rows:
    registers per band; missed: allowed chance that a pair of just that
    similarity shares no band; task_shingles: shingles that one task holds
    at a time, beyond which a cluster is compared block by block.
    """

    words: int = 5
    percent: int = 80
    rows: int = 5
    missed: float = 1e-6
    task_shingles: int = 4_000_000

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.missed) / math.log(1 - (self.percent / 100) ** self.rows))


def shingle_sets(block: Words, n: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; a shorter text is one shingle."""
    words = np.diff(block.bounds)
    counts = np.where(words > 0, np.maximum(words - n + 1, 1), 0)
    cuts = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(cuts[-1]) + np.repeat(block.bounds[:-1] - cuts[:-1], counts)
    hashes = block.spans(starts, np.minimum(starts + n, np.repeat(block.bounds[1:], counts)))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """One row of compressed minima per non-empty set."""
    flat = np.concatenate(sets)
    heads = np.cumsum([0, *map(len, sets[:-1])])
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = np.empty((len(sets), count), dtype=np.uint16)
    for j in range(count):
        least = np.minimum.reduceat((flat ^ seeds[2 * j]) * (seeds[2 * j + 1] | np.uint64(1)), heads)
        # a double's exponent is the leading-zero count, followed by the mantissa
        bits = (least | np.uint64(1)).astype(np.float64).view(np.uint64)
        out[:, j] = ((bits >> np.uint64(52 - MANTISSA_BITS)) - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16)
    return out


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each row of registers."""
    bands = found.reshape(len(found), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bands[:, :, i])
    return keys


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64).ravel(), pa.int64())


def set_signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """Per row of (doc_id, text): text_key, set size, set fingerprint and bands."""
    ship_package(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(2), lower=True):
                sets = shingle_sets(block, like.words)
                some = np.array([i for i, s in enumerate(sets) if len(s)], dtype=np.int64)
                prints = np.zeros((len(sets), 2), dtype=np.uint64)
                counts = np.zeros(len(sets), dtype=np.int64)
                keys = np.zeros((0, like.bands), dtype=np.uint64)
                if len(some):
                    full = [sets[i] for i in some]
                    keys = band_keys(registers(full, like.bands * like.rows), like.rows)
                    for i, s in zip(some, full, strict=True):
                        prints[i] = mix(s).sum(), mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
                        counts[i] = len(s)
                cuts = np.concatenate(([0], np.cumsum(np.where(counts > 0, like.bands, 0))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, len(sets)),
                        batch.column(1).slice(block.first, len(sets)),
                        pa.array(counts, pa.int64()),
                        _signed(prints[:, 0]),
                        _signed(prints[:, 1]),
                        pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), _signed(keys)),
                    ],
                    ["doc_id", "text_key", "n_shingles", "p1", "p2", "bands"],
                )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        sign, "doc_id long, text_key long, n_shingles long, p1 long, p2 long, bands array<long>"
    )


def link_sets(sets: list[np.ndarray], like: Similarity) -> np.ndarray:
    """Component number of each set, by exact comparison of likely pairs."""
    sizes = np.array([len(s) for s in sets])
    label = np.full(len(sets), -1)
    found = registers(sets, like.bands * like.rows) if len(sets) > 2 else None
    least = like.percent / 100
    slack = 5 * math.sqrt(least * (1 - least) / (like.bands * like.rows))
    rest = np.arange(len(sets))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        component = label[queue[0]] = queue[0]
        while queue and len(rest):
            at = queue.pop()
            low, high = np.minimum(sizes[rest], sizes[at]), np.maximum(sizes[rest], sizes[at])
            likely = 100 * low >= like.percent * high
            if found is not None:
                agree = (found[rest] == found[at]).mean(axis=1)
                likely &= (agree - CHANCE) / (1 - CHANCE) >= least - slack
            near = rest[likely]
            if not len(near):
                continue
            flat = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[at], flat), sizes[at] - 1)
            heads = np.concatenate(([0], np.cumsum(sizes[near])[:-1]))
            shared = np.add.reduceat((sets[at][place] == flat).astype(np.int64), heads)
            linked = near[100 * shared >= like.percent * (sizes[near] + sizes[at] - shared)]
            label[linked] = component
            queue.extend(linked.tolist())
            rest = rest[label[rest] < 0]
    return label


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of equal (cluster, block), from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(keys[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Component of near-duplicates of each document.

    ``docs`` has (doc_id, text). Returns per row doc_id, text_key (the
    text's xxhash64), n_shingles, component_id (smallest doc_id reachable
    over links) and kept (whether the row is that document). A text without
    words is linked with nothing. A row without doc_id is linked with
    nothing, has no component and is kept. Rows that share a doc_id are one
    document and get the same verdict when their texts agree.
    """
    signed = stored(set_signatures(docs, like), "signatures")
    worded = signed.where("n_shingles > 0 and doc_id is not null")
    leaders = stored(
        worded.groupBy("p1", "p2").agg(
            F.min(F.struct("doc_id", "text_key")).alias("lead"),
            F.min("n_shingles").alias("n_shingles"),
            F.min("bands").alias("bands"),
        ).select("p1", "p2", "lead.doc_id", "lead.text_key", "n_shingles", "bands"),
        "leaders",
    )
    banded = leaders.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    clusters = connected_components(
        banded.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).where("a > b")
    )
    members = clusters.join(leaders, clusters["node"] == leaders["doc_id"]).select(
        "doc_id", "text_key", "component", "n_shingles"
    )
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / like.task_shingles).cast("int").alias("blocks")
    )
    # A cluster too large for a task is cut into blocks, and every pair of
    # blocks meets in one task; the usual cluster is one block.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    meets = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    placed = members.join(blocks, "component").select("doc_id", "text_key", "component", F.explode(meets).alias("block"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            ids = group.column(2).to_numpy()
            sets = [s for block in word_blocks(group.column(3), lower=True) for s in shingle_sets(block, like.words)]
            order = np.argsort(ids, kind="stable")
            roots = link_sets([sets[i] for i in order], like)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order], pa.int64()), pa.array(ids[order][roots], pa.int64())], ["a", "b"]
            )

    gathered = (
        texts.join(placed, ["doc_id", "text_key"])
        .select("component", "block", "doc_id", "text")
        .repartition("component", "block")
        .sortWithinPartitions("component", "block")
    )
    linked = connected_components(gathered.mapInArrow(compare, "a long, b long"))
    groups = leaders.join(linked, leaders["doc_id"] == linked["node"], "left").select(
        "p1", "p2", F.coalesce("component", "doc_id").alias("component_id")
    )
    lone = signed.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "text_key", "n_shingles", "component_id"]
    found = worded.join(groups, ["p1", "p2"]).select(*columns).union(lone.select(*columns))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    The document with the smallest doc_id stays. Of rows that agree in
    doc_id and text one stays, also where doc_id is null.
    """
    found = near_duplicates(docs.select("doc_id", "text"), like)
    key, turn = fresh_name(docs, "_text_key"), fresh_name(docs, "_turn")
    gone = found.where(~F.col("kept")).select("doc_id", F.col("text_key").alias(key)).distinct()
    same = Window.partitionBy("doc_id", key).orderBy(F.lit(1))
    return (
        docs.withColumn(key, F.xxhash64("text"))
        .join(gone, ["doc_id", key], "left_anti")
        .withColumn(turn, F.row_number().over(same))
        .where(F.col(turn) == 1)
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )
