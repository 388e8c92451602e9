"""Token counts of a corpus for every context limit, from one histogram.

Documents are counted by encoded length. From that exact histogram, sums
over all longer (or shorter) lengths answer how many tokens the corpus has,
any quantile of the lengths, and how many tokens are left when every
document is cut at a limit. Only (length, documents) pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.encoding import encoder
from gridpress.session import ship_package


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Documents per encoded length: (n_tokens, docs). Null and empty texts have length 0."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.diff(bounds) for _, bounds in encoder(tokenizer).encode(batch.column(0))]
            n, docs = np.unique(np.concatenate(lengths or [np.zeros(0, dtype=np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["n_tokens", "docs"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "n_tokens long, docs long")
    return counted.groupBy("n_tokens").agg(F.sum("docs").alias("docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length would mean as a context limit.

    One row per length of the histogram: docs of exactly that length,
    docs_longer, tokens_within (tokens of the documents that fit whole),
    tokens_truncated (tokens left when all are cut there), total_tokens and
    quantile (share of documents that fit). Rows stand for lengths, never
    for documents, so the one ordered pass stays small.
    """
    everything = Window.partitionBy(F.lit(1))
    up_to = everything.orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.col("n_tokens") * F.col("docs")
    sums = histogram.select(
        "n_tokens",
        "docs",
        (F.sum("docs").over(everything) - F.sum("docs").over(up_to)).alias("docs_longer"),
        F.sum(tokens).over(up_to).alias("tokens_within"),
        F.sum(tokens).over(everything).alias("total_tokens"),
        (F.sum("docs").over(up_to) / F.sum("docs").over(everything)).alias("quantile"),
    )
    return sums.withColumn("tokens_truncated", F.col("tokens_within") + F.col("n_tokens") * F.col("docs_longer"))
