"""From raw documents to training shards, in five stages.

Each stage takes what the one before it kept: the tables' folder also holds
``benchmark.parquet``, whose items must not be trained on. All stages but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name, word_count
from gridpress.llm.decontamination import without_contaminated
from gridpress.llm.mixing import mix_sources
from gridpress.llm.near_duplicates import without_near_duplicates
from gridpress.llm.quality import clean_documents
from gridpress.llm.sharding import interleave_shards
from gridpress.llm.tables import stored

SHARDS = 40


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rejected documents, and failing lines from the rest."""
    verdict = F.col(fresh_name(docs, "quality"))
    changed = {"text": verdict["clean_text"], "n_chars": F.length(verdict["clean_text"]).cast("long")}
    return clean_documents(docs).where(verdict["kept"]).select(
        *[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns]
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words.

    A document that the mixture takes in part, at the end of a source's
    budget, is taken whole.
    """
    mixed = mix_sources(docs, word_count(F.col("text")), F.xxhash64("doc_id", "text"))
    taken = F.col(fresh_name(docs, "mixture"))
    copies = F.ceil(taken["taken"] / taken["size"]).cast("int")
    copy = fresh_name(docs, "_copy")
    return (
        mixed.where(taken["taken"] > 0)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), copies)))
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deal the documents into shards that all match the mixture; adds shard and slot.

    Documents that the mixture repeats have their copies in different shards.
    """
    return interleave_shards(docs, SHARDS, F.xxhash64(F.lit(9), "doc_id", "text"), ["doc_id"], apart=SHARDS // 4)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
