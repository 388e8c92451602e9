"""The corpus jobs over a folder of tables: (spark, folder) -> DataFrame.

Each reads ``<folder>/documents.parquet`` whole and returns one row per
document unless its docstring says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpress.llm import (
    decontamination,
    filter_audit,
    languages,
    licences,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    token_counts,
    token_files,
    vector_codes,
)
from gridpress.llm import repeated_passages as passages
from gridpress.llm.columns import word_count
from gridpress.llm.encoding import tokenizer_path
from gridpress.llm.tables import stored
from gridpress.session import fresh_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether line-first cleaning keeps it."""
    q = F.col("quality")
    return quality.clean_documents(_documents(spark, folder).select("doc_id", "text")).select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        q["base_failed"].alias("base_failed"),
        q["kept"].alias("kept"),
        q["lost_chars"].alias("lost_chars"),
    )


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of sources weighing 5, 2, 1 takes."""
    docs = _documents(spark, folder).select("doc_id", "text", "source")
    mixed = mixing.mix_sources(docs, word_count(F.col("text")), F.xxhash64(F.lit(4), "doc_id", "text"))
    m = F.col("mixture")
    return mixed.select("doc_id", *[m[c].alias(c) for c in ("size", "source_size", "target", "taken")], "source")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document among 40 shards of equal counts."""
    docs = _documents(spark, folder).select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = sharding.interleave_shards(docs, 40, F.xxhash64(F.lit(9), "doc_id", "text_crc32"), ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word windows of earlier ones."""
    docs = _documents(spark, folder).select("doc_id", "text")
    return passages.remove_repeated(docs, 13).select("doc_id", "n_words", "n_removed", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of documents whose 3-word shingles agree by 85 percent or more."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(words=3, percent=85))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, tokenizer_path())
    return token_files.read_token_files(spark, path)


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens kept, and documents that fit, for every context limit; one row per length."""
    return token_counts.context_limits(token_counts.length_histogram(_documents(spark, folder), tokenizer_path()))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold items of ``<folder>/benchmark.parquet``: one row per document and item."""
    return decontamination.contaminated_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = languages.fit_languages(docs.where(~held_out))
    return languages.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in documents: one row per document, unit and licence."""
    return licences.scan_licences(_documents(spark, folder))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part code of each usable vector, with its error and that of its label."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    codes, books = vector_codes.compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    # written first, so the number of labels is known when the join is planned
    by_label = stored(codes.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    same = F.col("v.label").eqNullSafe(F.col("l.label"))
    return codes.alias("v").join(by_label.alias("l"), same).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts per kind, and all spans."""
    clear = ("email", "ip", "card", "phone")
    spans = F.col("personal")
    found = personal_data.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.size(personal_data.of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in clear],
        F.sha2(personal_data.listed(personal_data.of_kinds(spans, *clear)), 256).alias("base_sha256"),
        personal_data.listed(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove in each of their 120 orders, per source and step."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return filter_audit.audit_filters(filter_audit.document_failures(_documents(spark, folder), labels))
