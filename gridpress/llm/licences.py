"""Licence scan by canonical digests.

Texts that differ only in case, punctuation, line breaks, title, copyright
lines, named parties or equivalent spellings are brought to one form and digested. A join on the
digest finds whole documents, and single lines of documents, that are a
known licence text or notice from end to end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpress.llm.licence_texts import EQUIVALENT_SPELLINGS, LICENCE_TEXTS, published_texts

# Every known text holds one of these, so other texts need no digest.
MARKER = r"(?i)licen[cs]e|rights\s+reserved|permission|free\s+software|redistribution"

# A line that names an owner, not one that only speaks of copyright, nor an
# item "(c)" of a list. "All rights reserved" belongs to it if more follows.
YEAR = r"(?:\d{4}|yyyy|year\b)"
COPYRIGHT_LINE = (
    rf"(?m)^[^\p{{L}}\n©]*(?:copyright[^\p{{L}}\p{{N}}\n]*(?:\(c\)|©|{YEAR})|\(c\)\s*(?:copyright\b|{YEAR})|©).*$"
    r"(?:\s*all rights reserved[^\p{L}\n]*$(?=\s*\S))?"
)
TITLE = (
    r"(?m)\A[^\p{L}\p{N}]*(?:the )?(?:mit|expat|isc|x11|zlib|apache|boost software|mozilla public"
    r"|(?:\d-clause |new |modified |revised |simplified )*bsd(?:[ -]\d-clause)?|gnu (?:lesser |library )?general public)"
    r" licen[cs]e(?: \([^)\n]*\))?[^\p{L}\p{N}\n]*$"
)
# Wording around the parties that each owner fills in.
PARTIES = (
    (r"neither the names? of .{1,200}? n?or the names of (?:its|any|the) ", "neither the name of the owner nor the names of its "),
    (r"is provided by .{1,200}? as is ", "is provided by the owner as is "),
    (r"in no event shall .{1,200}? be liable ", "in no event shall the owner be liable "),
)


def canonical_text(text: Column) -> Column:
    """Lower-case words without title, punctuation, copyright lines, parties and variant spellings."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), TITLE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for wording, usual in PARTIES:
        text = F.regexp_replace(text, wording, usual)
    for variant, usual in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(variant), F.lit(usual))
    return F.trim(text)


def known_digests(docs: DataFrame, texts: tuple[tuple[str, str], ...] = LICENCE_TEXTS) -> DataFrame:
    """Digest of each known licence text: (digest, licence)."""
    known = docs.sparkSession.createDataFrame(list(texts), "licence string, text string")
    return known.select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "licence").distinct()


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences found in (doc_id, text) rows.

    Returns doc_id, unit (``document`` if its whole text is a licence,
    ``line`` if lines of it are), licence and occurrences, for matches only
    and per row of ``docs``. Null and empty texts match nothing. The known
    texts are a short fixed list, so they go to every task.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(MARKER))
    digest = F.struct(F.lit("document").alias("unit"), F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
    units = F.concat(
        F.array(digest),
        F.transform(lines, lambda x: F.struct(F.lit("line").alias("unit"), F.sha2(canonical_text(x), 256).alias("digest"))),
    )
    marked = docs.where(F.col("text").rlike(MARKER)).select("doc_id", units.alias("units"))
    counted = marked.select(
        "doc_id",
        F.explode(
            F.transform(
                F.array_distinct("units"),
                lambda u: F.struct(
                    u.alias("found"), F.size(F.filter("units", lambda other: other == u)).alias("occurrences")
                ),
            )
        ).alias("u"),
    ).select("doc_id", "u.found.unit", "u.found.digest", "u.occurrences")
    known = known_digests(docs, (*LICENCE_TEXTS, *published_texts()))
    return counted.join(F.broadcast(known), "digest").select("doc_id", "unit", "licence", "occurrences")
