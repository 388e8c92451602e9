"""Token ids as ORC files, ready for training readers.

Documents are ordered by id, encoded, and written with ORC's own integer
run-length encoding, row indexes, and Bloom filters on the document id. A
reader takes stripes in parallel, and skips those that cannot hold an id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpress.llm.encoding import encoder
from gridpress.session import ship_package

#: Rows per entry of a file's row index, the unit that a lookup can skip.
ROWS_PER_INDEX = 1000


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write (doc_id, text) as token ids to ORC files in ascending doc_id order.

    Each document ends with ``end_id``; a null or empty text is that id
    alone. Null ids come first, and rows with equal ids stay apart, ordered
    by their text's hash. ``part`` numbers the files' ranges of ids in
    order, ``start_in_part`` counts the ids before the document within it.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for ids, bounds in encoder(tokenizer).encode(batch.column(1)):
                n = len(bounds) - 1
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(n + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, n),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))),
                        pa.array(np.full(n, part), pa.int32()),
                        pa.array(start + bounds[:-1], pa.int64()),
                    ],
                    ["doc_id", "ids", "part", "start_in_part"],
                )
                start, done = start + int(bounds[-1]), done + n

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    ordered = keyed.repartitionByRange("doc_id", "text_hash").sortWithinPartitions("doc_id", "text_hash")
    written = ordered.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, part int, start_in_part long"
    )
    (
        written.write.option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", str(ROWS_PER_INDEX))
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens, ids_crc32 of each document.

    ``start`` counts the ids of all documents before it. The checksum runs
    over the ids as little-endian unsigned 32-bit integers.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            bounds = lists.offsets.to_numpy()
            raw = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    batch.column(3),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array(sums, pa.int64()),
                ],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids_crc32"],
            )

    files = spark.read.orc(path)
    rows = files.select("doc_id", "ids", "part", "start_in_part").mapInArrow(
        check, "doc_id long, part int, start_in_part long, n_tokens long, ids_crc32 long"
    )
    sizes = files.groupBy("part").agg(F.sum(F.size("ids")).alias("part_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_start"))
    return rows.join(parts, "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32"
    )
