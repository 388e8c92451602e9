"""Line-first cleaning of documents, with JVM-side column functions only.

Every line is judged, for its punctuation with its paragraph: does it read like a sentence, or like
navigation, decoration or boilerplate? Failing lines are removed, and a
document that loses too large a share of its words is rejected as a whole.
All work stays in one row, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpress.llm.columns import fresh_name, words

SYMBOL_PATTERN = r"[#*$%&|<>]"
HAS_WORD = r"[^\x20\x09-\x0D]"

# One heading mark, bullet or percent sign is no decoration, whatever the line's length.
SEVERAL_SYMBOLS = r"[#*$%&|<>]+[^#*$%&|<>]+[#*$%&|<>]+[^#*$%&|<>]+[#*$%&|<>]"
# Thai and Lao prose is written without punctuation.
PUNCTUATED = r"[\p{P}\p{IsThai}\p{IsLao}]"
# The line break before a blank line; splitting there keeps every line whole.
PARAGRAPH_END = r"\n(?=[\x20\x09\x0B-\x0D]*(?:\n|\z))"

#: Phrases of page furniture: short lines holding one are not content.
BOILERPLATE = (
    "accept cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "enable javascript", "click here", "read more", "sign in", "log in", "subscribe to",
    "share this", "back to top", "skip to content", "add to cart", "all rights reserved",
)
BOILERPLATE_PHRASE = r"(?<![\p{L}\p{N}])(?:" + "|".join(BOILERPLATE) + r")(?![\p{L}\p{N}])"


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document rule.

    min_words: a document with fewer words is rejected.
    max_repeat_percent: so many of its words may lie in repeated 3-word windows.
    max_symbol_percent: so many of a line's characters may be symbols, if they
    stand in three places or more, or without a letter or digit.
    short_line: lines of fewer characters are tested for navigation and
    boilerplate, longer ones must stand in a paragraph with punctuation.
    max_lost_percent: so many of a document's characters may stand in failed lines.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 5
    short_line: int = 80
    max_lost_percent: int = 30


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def line_fails(line: Column, paragraph: Column, rules: LineRules) -> Column:
    """Whether a line of a paragraph is something other than content."""
    short = F.length(line) < rules.short_line
    decorated = F.regexp_count(line, F.lit(SYMBOL_PATTERN)) * 100 > F.length(line) * rules.max_symbol_percent
    decorated = decorated & (line.rlike(SEVERAL_SYMBOLS) | ~line.rlike(r"[\p{L}\p{N}]"))
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}.*\s.*\p{Lu}.*\s.*\p{Lu}")
    unpunctuated = ~short & ~paragraph.rlike(PUNCTUATED)
    monotone = line.rlike(r"(?:^| )([^ ]+)(?: \1){4}(?: |$)")
    navigation = short & (line.rlike(r"[|»›•].*[|»›•]") | F.lower(line).rlike(BOILERPLATE_PHRASE))
    return shouted | unpunctuated | navigation | decorated | monotone


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """Judge every document and clean its text line by line.

    Returns the frame's own columns plus one struct ``quality`` (renamed
    with trailing underscores if taken) with fields n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, line_chars,
    lost_chars, kept and clean_text (the lines that pass). A null or empty text
    has no words and is rejected; rows are never dropped or merged here.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    own = [F.col(f"`{c}`") for c in docs.columns]
    name = fresh_name(docs, "quality")
    w, n, chars, paragraphs, judged, hashes, triads, windows, starts = (
        fresh_name(docs, x)
        for x in ("_words", "_count", "_chars", "_paragraphs", "_judged", "_hashes", "_triads", "_windows", "_starts")
    )

    # One step per array: each is referred to more than once by the next
    # step, so Spark keeps it as a column and computes it once per row.
    step = docs.select(*own, words(body).alias(w), F.split(body, PARAGRAPH_END).alias(paragraphs))
    at = F.col(w)
    verdicts = F.flatten(F.transform(
        F.col(paragraphs),
        lambda paragraph: F.transform(
            F.split(paragraph, "\n"),
            lambda line: F.struct(
                line.alias("line"),
                line.rlike(HAS_WORD).alias("worded"),
                (line.rlike(HAS_WORD) & line_fails(line, paragraph, rules)).alias("fails"),
            ),
        ),
    ))
    step = step.select(
        *own,
        F.size(at).cast("long").alias(n),
        F.length(F.array_join(at, "")).cast("long").alias(chars),
        verdicts.alias(judged),
        F.transform(at, lambda x: F.xxhash64(x)).alias(hashes),
    )
    # hashes of 3-word windows, from those of their words
    h, count = F.col(hashes), F.greatest(F.size(hashes) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(h, F.lit(1), count), F.slice(h, F.lit(2), count), lambda a, b: F.xxhash64(a, b))
    triples = F.zip_with(pairs, F.slice(h, F.lit(3), count), lambda a, b: F.xxhash64(a, b))
    step = step.select(*own, n, chars, judged, triples.alias(triads))
    # only a text that repeats a window needs its windows sorted
    order = F.sort_array(F.transform(triads, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    no_order = F.array().cast("array<struct<h:bigint,i:int>>")
    step = step.select(
        *own, n, chars, judged,
        F.when(F.size(F.array_distinct(triads)) < F.size(triads), order).otherwise(no_order).alias(windows),
    )
    pairs = F.col(windows)
    repeated = F.filter(
        pairs, lambda p, i: (p["h"] == F.get(pairs, i - 1)["h"]) | (p["h"] == F.get(pairs, i + 1)["h"])
    )
    step = step.select(*own, n, chars, judged, F.sort_array(repeated["i"]).alias(starts))
    at, row = F.col(starts), F.col(judged)
    covered = _sum(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))))
    worded = F.filter(row, lambda x: x["worded"])["line"]
    passed = F.filter(row, lambda x: ~x["fails"])["line"]
    # As the output of a generator, so that a filter on the verdict is not
    # moved below, where it would compute every array anew per element.
    step = step.select(
        *own,
        F.explode_outer(F.array(F.struct(
            F.col(n).alias("n_words"),
            F.col(chars).alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            (F.size(worded) - F.size(F.array_distinct(worded))).cast("long").alias("n_dup_lines"),
            covered.alias("n_repeat_words"),
            _sum(F.transform(row, lambda x: F.length(x["line"]))).alias("line_chars"),
            _sum(F.transform(row, lambda x: F.when(x["fails"], F.length(x["line"])).otherwise(0))).alias("lost_chars"),
            F.array_join(passed, "\n").alias("clean_text"),
        ))).alias(name),
    )
    q = F.col(name)
    failed = (q["n_words"] < rules.min_words) | (
        q["n_repeat_words"] * 100 > q["n_words"] * rules.max_repeat_percent
    )
    kept = ~failed & (q["lost_chars"] * 100 <= q["line_chars"] * rules.max_lost_percent)
    return step.withColumn(name, q.withField("base_failed", failed).withField("kept", kept))
