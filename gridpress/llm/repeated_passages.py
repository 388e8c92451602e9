"""Removing passages that an earlier document already holds.

Every window of k consecutive words is an edge of a De Bruijn graph over
the corpus. Neighbouring edges that share their smallest inner word group
(the anchor) form a short path, which is stored and compared as one item. A
path that reads the same wherever its anchor occurs does not branch: one
join on its hash finds its first document. Only where paths of one anchor
differ are they opened into single windows. Paths that follow each other in
a document and in its source are then joined, so a copied passage of any
length becomes one span, and the words at both places are compared.

Anchors that occur once are dropped before anything else is computed, so
unique text is never shuffled window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.hashing import Words, word_blocks
from gridpress.llm.tables import Workspace
from gridpress.session import ship_package

#: Words of an anchor. Shorter ones repeat by chance, longer ones give more paths.
ANCHOR_WORDS = 5


def _paths(block: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paths of a block of texts: first window, number of windows, anchor."""
    none = np.zeros(0, dtype=np.int64)
    n, inner = len(block.starts), k - ANCHOR_WORDS + 1
    if n < k:
        return none, none, none.astype(np.uint64)
    at = np.arange(n - ANCHOR_WORDS + 1)
    groups = block.spans(at, at + ANCHOR_WORDS)
    least = groups[: n - k + 1].copy()
    for i in range(1, inner):
        np.minimum(least, groups[i : i + len(least)], out=least)
    text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
    whole = text[: n - k + 1] == text[k - 1 :]
    fresh = whole.copy()
    fresh[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1 : n - k + 1] != text[: n - k])
    ends = np.append(np.flatnonzero(~whole), n - k + 1)
    starts = np.flatnonzero(fresh)
    stops = np.minimum(np.append(starts[1:], n - k + 1), ends[np.searchsorted(ends, starts)]) if len(starts) else starts
    return starts, stops - starts, least[starts]


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64), pa.int64())


def _anchors(k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in word_blocks(batch.column(1)):
                starts, _, anchors = _paths(block, k)
                rows = block.first + np.searchsorted(block.bounds, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays([_longs(anchors), pa.array(ids[rows], pa.int64())], ["anchor", "doc_id"])

    return find


def _shared_paths(k: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(i).to_numpy() for i in (0, 1))
            marks = batch.column(3)
            bounds, values = marks.offsets.to_numpy(), marks.values.to_numpy().view(np.uint64)
            for block in word_blocks(batch.column(2)):
                starts, counts, anchors = _paths(block, k)
                last = block.first + len(block.bounds) - 1
                shared = np.isin(anchors, values[bounds[block.first] - bounds[0] : bounds[last] - bounds[0]])
                starts, counts, anchors = starts[shared], counts[shared], anchors[shared]
                rows = np.searchsorted(block.bounds, starts, side="right") - 1
                sums = np.concatenate(([0], np.cumsum(counts)))
                at = np.arange(sums[-1]) + np.repeat(starts - sums[:-1], counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[block.first + rows], pa.int64()),
                        pa.array(keys[block.first + rows], pa.int64()),
                        pa.array(starts - block.bounds[rows], pa.int32()),
                        _longs(anchors),
                        _longs(block.spans(starts, starts + counts + (k - 1))),
                        pa.ListArray.from_arrays(pa.array(sums, pa.int32()), _longs(block.spans(at, at + k))),
                    ],
                    ["doc_id", "text_key", "start", "anchor", "path", "windows"],
                )

    return cut


def _joined(spans: DataFrame) -> DataFrame:
    """Spans that continue each other in the document and in its source, as one."""
    line = Window.partitionBy("doc_id", "text_key", "source", F.col("start") - F.col("source_start")).orderBy("start")
    end = F.col("start") + F.col("n_windows")
    reached = F.max(end).over(line.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start") <= reached, 0).otherwise(1)
    keys = ["doc_id", "text_key", "source", "passage", F.col("start") - F.col("source_start")]
    return (
        spans.withColumn("fresh", fresh)
        .withColumn("passage", F.sum("fresh").over(line))
        .groupBy(*keys[:4], keys[4].alias("shift"))
        .agg(F.min("start").alias("start"), F.max(end).alias("end"))
        .select(
            "doc_id", "text_key", "start", (F.col("end") - F.col("start")).alias("n_windows"), F.col("source.doc_id").alias("source_id"),
            F.col("source.text_key").alias("source_key"), (F.col("start") - F.col("shift")).alias("source_start"),
        )
    )


def _word_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words of each place (start, number of words) in a text."""
    for batch in batches:
        rows, starts, counts, sums = [], [], [], []
        for row, (text, places) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            words = text.as_buffer().to_pybytes().split()
            for start, count in zip(*(places.values.field(i).to_pylist() for i in (0, 1)), strict=True):
                rows.append(row)
                starts.append(start)
                counts.append(count)
                sums.append(hashlib.md5(b" ".join(words[start : start + count])).digest())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)),
                pa.array(starts, pa.int32()),
                pa.array(counts, pa.int32()),
                pa.array(sums, pa.binary()),
            ],
            ["doc_id", "text_key", "start", "words", "digest"],
        )


def _verified(texts: DataFrame, spans: DataFrame, k: int) -> DataFrame:
    """The spans whose words are the same in the document and in its source."""
    spans = spans.withColumn("words", F.col("n_windows") + (k - 1))
    own = ["doc_id", "text_key", "start", "words"]
    there = ["source_id", "source_key", "source_start", "words"]
    places = spans.select(*own).union(spans.select(*there)).distinct()
    lists = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "words")).alias("places"))
    digests = (
        texts.join(lists, ["doc_id", "text_key"])
        .select("doc_id", "text_key", "text", "places")
        .mapInArrow(_word_digests, "doc_id long, text_key long, start int, words int, digest binary")
        .distinct()
    )
    source = digests.toDF(*there, "source_digest")
    both = spans.join(digests, own).join(source, there)
    return both.where("digest = source_digest").drop("words", "digest", "source_digest")


def repeated_spans(docs: DataFrame, k: int = 13) -> DataFrame:
    """Word spans whose windows of ``k`` words start in an earlier document too.

    ``docs`` has (doc_id, text). Returns doc_id, text_key (the text's
    xxhash64), start (word number), n_windows (so the span covers
    n_windows + k - 1 words), and where the same words stand: source_id, the
    smallest doc_id that holds them, source_key and source_start. A passage
    copied from one source is one span; spans may overlap. A row without
    doc_id neither removes nor loses anything; rows that share a doc_id do
    not count as earlier than each other.
    """
    ship_package(docs.sparkSession)
    space = Workspace(docs.sparkSession, "repeated-spans")
    known = docs.where("doc_id is not null")
    anchors = space.store(known.select("doc_id", "text").mapInArrow(_anchors(k), "anchor long, doc_id long"), "anchors")
    repeated = space.store(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "repeated")
    marks = space.store(anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("marks")), "marks")
    texts = known.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    paths = space.store(
        texts.join(marks, "doc_id")
        .select("doc_id", "text_key", "text", "marks")
        .mapInArrow(
            _shared_paths(k), "doc_id long, text_key long, start int, anchor long, path long, windows array<long>"
        ),
        "paths",
    )
    space.drop("anchors", "repeated", "marks")
    place = F.struct("doc_id", "text_key", "start")
    sources = space.store(paths.groupBy("anchor", "path").agg(F.min(place).alias("first")), "sources")
    traced = paths.join(sources, ["anchor", "path"])
    source = [F.struct("first.doc_id", "first.text_key").alias("source"), F.col("first.start").alias("source_start")]
    whole = traced.where("first.doc_id < doc_id").select(
        "doc_id", "text_key", "start", F.size("windows").alias("n_windows"), *source
    )
    # Where an anchor's paths differ, windows can still recur one by one. The
    # first holders of each path hold every window that there is.
    branching = sources.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    opened = space.store(
        traced.where("first.doc_id = doc_id")
        .join(branching, "anchor")
        .select("doc_id", "text_key", "start", "anchor", F.posexplode("windows").alias("i", "window"))
        .select("doc_id", "text_key", (F.col("start") + F.col("i")).alias("start"), "anchor", "window"),
        "windows",
    )
    first = opened.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.max("doc_id").alias("last"))
    single = (
        opened.join(first.where("first.doc_id < last"), ["anchor", "window"])
        .where("first.doc_id < doc_id")
        .select("doc_id", "text_key", "start", F.lit(1).alias("n_windows"), *source)
    )
    pieces = space.store(whole.union(single), "pieces")
    space.drop("paths", "sources", "windows")
    spans = space.store(_joined(pieces), "spans")
    space.drop("pieces")
    return space.store(_verified(texts, spans, k), "verified")


def remove_repeated(docs: DataFrame, k: int = 13) -> DataFrame:
    """Cut repeated spans out of each text.

    Returns per row doc_id, n_words, n_removed, kept_text (remaining words
    joined by one space) and kept_sha256 (lowercase hex of its UTF-8
    bytes). A null or empty text has no words and an empty kept_text.
    """
    spans = repeated_spans(docs, k)
    lists = spans.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "n_windows")).alias("spans")
    ).select("doc_id", "text_key", F.col("spans.start").alias("starts"), F.col("spans.n_windows").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                kept = words
                if starts.is_valid:
                    steps = np.zeros(len(words) + 1, dtype=np.int64)
                    begin, count = (x.values.to_numpy(zero_copy_only=False) for x in (starts, counts))
                    np.add.at(steps, begin, 1)
                    np.add.at(steps, begin + count + (k - 1), -1)
                    kept = list(compress(words, (np.cumsum(steps[:-1]) == 0).tolist()))
                body = b" ".join(kept)
                found.append((len(words), len(words) - len(kept), body, hashlib.sha256(body).hexdigest()))
            total, removed, bodies, sums = zip(*found, strict=True) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(total, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(bodies, pa.binary()).cast(pa.string()),
                    pa.array(sums, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return (
        texts.join(lists, ["doc_id", "text_key"], "left")
        .select("doc_id", "text", "starts", "counts")
        .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
    )
