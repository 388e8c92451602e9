"""Language of whole texts: known words first, character groups for the rest.

A known word scores by its log frequency in each language. An unseen word
is read character by character, each time with the longest character group
that the model knows, falling back to shorter ones. A text's score is the
sum over its words.

The model is fitted on a bounded sample of labelled texts and kept to a
bounded number of table rows, whatever the corpus holds. A row names only
the languages in which it occurs, so the model does not grow with their
number.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridpress.llm.hashing import SpanMemory, Words, word_blocks
from gridpress.session import ship_package

LETTERS = regex.compile(r"\p{L}+")
UNKNOWN = "und"


#: Languages by number, each with what a part adds to its log likelihood
#: over languages in which the part does not occur.
Gains = tuple[tuple[int, float], ...]


@dataclass(frozen=True)
class LanguageModel:
    """Gains of words and of character groups."""

    languages: list[str]
    words: dict[str, Gains]
    groups: dict[str, Gains]
    longest: int

    def score(self, word: str) -> Gains:
        """What a lower-case word adds to the log likelihood of languages."""
        known = self.words.get(word)
        if known is not None:
            return known
        padded = f" {word} "
        total, n = defaultdict(float), 0
        for end in range(2, len(padded) + 1):
            for size in range(min(self.longest, end), 0, -1):
                found = self.groups.get(padded[end - size : end])
                if found is not None:
                    for language, gain in found:
                        total[language] += gain
                    n += 1
                    break
        return tuple((language, gain / n) for language, gain in total.items())


def fit_languages(
    docs: DataFrame, sample_docs: int = 1500, table_rows: int = 200_000, longest: int = 4
) -> LanguageModel:
    """Fit on (text, lang) rows; rows without either are left out.

    About ``sample_docs`` distinct texts per language are used, chosen by
    their hash, and about ``table_rows`` words and as many character groups
    are kept, the most frequent of each language.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    # copies count once, as they do in the sample
    distinct = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts"))
    counts = {r["lang"]: r["texts"] for r in distinct.collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], {}, {}, longest)
    odds = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, sample_docs / counts[lang]))])
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.where(chance < F.try_element_at(odds, F.col("lang"))).distinct()
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("part"))
        .groupBy("lang", "part")
        .agg(F.count("*").alias("n"))
    )
    padded = F.concat(F.lit(" "), "part", F.lit(" "))
    sizes = F.array(*[F.lit(i) for i in range(1, longest + 1)])
    starts = F.sequence(F.lit(1), F.length(padded))
    pieces = F.flatten(F.transform(sizes, lambda n: F.transform(starts, lambda at: F.substring(padded, at, n))))
    groups = words.select("lang", F.explode(pieces).alias("part"), "n").groupBy("lang", "part").agg(F.sum("n").alias("n"))
    rows = max(1000, table_rows // len(languages))
    return LanguageModel(
        languages,
        _log_frequencies(words, languages, rows, F.lit(0), least=3),
        _log_frequencies(groups, languages, rows, F.length("part")),
        longest,
    )


def _log_frequencies(
    counts: DataFrame, languages: list[str], rows: int, kind: Column, least: int = 1
) -> dict[str, Gains]:
    """Gains by the smoothed log frequency of each part among parts of its kind.

    Parts counted fewer than ``least`` times in a language are left out. A
    part missing from a language has the same low frequency in all of them,
    below that of any part found: a language known from few texts, or from
    none with a letter, must not win by what it was never seen with.
    """
    totals = Window.partitionBy("lang", "kind")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "part"))
    top = counts.withColumn("kind", kind).withColumn("total", F.sum("n").over(totals)).where(F.col("n") >= least)
    found = top.withColumn("rank", rank).where(F.col("rank") <= rows).select("lang", "part", "kind", "n", "total").collect()
    at = {lang: i for i, lang in enumerate(languages)}
    most: dict[int, int] = {}
    for r in found:
        most[r["kind"]] = max(most.get(r["kind"], 0), r["total"])
    table: dict[str, list] = defaultdict(list)
    for r in found:
        missing = math.log(0.5 / (most[r["kind"]] + 1))
        table[r["part"]].append((at[r["lang"]], math.log((r["n"] + 0.5) / (r["total"] + 1)) - missing))
    return {part: tuple(sorted(gains)) for part, gains in table.items()}


class _Column:
    """An array that grows at its end."""

    def __init__(self, dtype: type, *first: int) -> None:
        self.data, self.n = np.zeros(1 << 12, dtype=dtype), 0
        self.extend(first)

    def extend(self, values: Sequence) -> None:
        while len(self.data) < self.n + len(values):
            self.data = np.concatenate((self.data, np.zeros_like(self.data)))
        self.data[self.n : self.n + len(values)] = values
        self.n += len(values)


class _Reader:
    """Scores words once and remembers them."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.reset()

    def reset(self) -> None:
        self.memory = SpanMemory(self.read)
        # word i has the languages and gains from ends[i] to ends[i + 1]
        self.ends, self.lettered = _Column(np.int64, 0), _Column(bool)
        self.languages, self.gains = _Column(np.int32), _Column(np.float64)

    def read(self, words: list[bytes]) -> None:
        ends, lettered, found = [], [], []
        for word in words:
            parts = LETTERS.findall(word.decode("utf-8", "replace").lower())
            for part in parts:
                found += self.model.score(part)
            ends.append(self.gains.n + len(found))
            lettered.append(bool(parts))
        self.ends.extend(ends)
        self.lettered.extend(lettered)
        self.languages.extend([language for language, _ in found])
        self.gains.extend([gain for _, gain in found])

    def sums(self, block: Words) -> tuple[np.ndarray, np.ndarray]:
        """Sum of gains per text and language, and whether texts have a letter."""
        rows = self.memory.rows(block.data, block.starts, block.ends, block.hashes)
        ends = self.ends.data
        texts, width = len(block.bounds) - 1, max(len(self.model.languages), 1)
        text = np.repeat(np.arange(texts), np.diff(block.bounds))
        counts = ends[rows + 1] - ends[rows]
        at = np.arange(counts.sum()) + np.repeat(ends[rows] - np.cumsum(counts) + counts, counts)
        places = np.repeat(text, counts) * width + self.languages.data[at]
        total = np.bincount(places, weights=self.gains.data[at], minlength=texts * width).reshape(texts, width)
        return total, np.bincount(text[self.lettered.data[rows]], minlength=texts) > 0


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (its share of the likelihood, 0 to 1) to (id, text) rows.

    Only the text is read. A text that is null or has no letter is ``und``
    with score 0, and so is every text if the model has no languages. Of
    equally likely languages the first by name is taken. Returns the first
    column of ``docs`` as it is, then lang_pred and score.
    """
    ship_package(docs.sparkSession)
    languages = np.array([*model.languages, UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(model)
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                if reader.memory.full():
                    reader.reset()
                sums, lettered = reader.sums(block)
                some = lettered & bool(model.languages)
                best, score = np.full(len(sums), len(languages) - 1), np.zeros(len(sums))
                if some.any():
                    own = sums[some]
                    best[some] = own.argmax(axis=1)
                    score[some] = 1 / np.exp(own - own.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(sums)), pa.array(languages[best].tolist(), pa.string()), pa.array(score)],
                    [first, "lang_pred", "score"],
                )

    first = docs.columns[0]
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(predict, f"`{first}` {kind}, lang_pred string, score double")
