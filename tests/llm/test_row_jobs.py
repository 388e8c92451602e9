"""Quality rules, source mixing and sharding against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

from corpus import SCHEMA, documents, prose, words
from pyspark.sql import functions as F

from gridpress.llm.columns import word_count
from gridpress.llm.mixing import mix_sources, source_targets
from gridpress.llm.quality import clean_documents
from gridpress.llm.sharding import interleave_shards


def text_statistics(text):
    w = words(text)
    triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    often = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered)


def test_text_statistics_match_plain_counts(docs):
    found = clean_documents(docs).select("text", "quality.*").collect()
    assert len(found) == len(documents())
    for r in found:
        got = r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]
        assert got == text_statistics(r["text"])
        assert r["base_failed"] == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r["base_failed"] and r["kept"])


def test_lines_that_are_no_content_are_removed(spark):
    good = "\n".join(prose(i, 40) for i in range(4))
    menu = "Home | News | Sport | Log in"
    cases = [good, f"{menu}\n{good}", "\n".join(["BUY THIS NOW!! CHEAP!! OFFERS!!"] * 40), f"{good}\n\n{good[:90]}."]
    rows = [(i, t, 5) for i, t in enumerate(cases)]
    # a column that is already named like the result
    found = clean_documents(spark.createDataFrame(rows, "doc_id long, text string, quality int")).orderBy("doc_id")
    got = [(r["quality_"]["kept"], r["quality_"]["clean_text"]) for r in found.collect()]
    assert got[0] == (True, good) and got[1] == (True, good)
    assert got[2] == (False, "") and got[3] == (True, cases[3])


def test_content_lines_stay(spark):
    wrapped = "\n".join(" ".join(f"word{i}x{k}" for k in range(12)) for i in range(6)) + "."
    urdu = " ".join(f"لفظ{i}" for i in range(60)) + "۔"
    short = "# Results\n\nSales rose by 5%.\n\n* two eggs\n\na new design in blue\n\nthe catalog in print"
    rows = [(i, t) for i, t in enumerate([wrapped, urdu, f"{short}\n \n{wrapped}\n\n"])]
    found = clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["quality"]["kept"] and r["quality"]["clean_text"] == r["text"] for r in found)
    # without any punctuation in its paragraph a long line is still no content
    tags = " ".join(f"tag{i}" for i in range(60))
    got = clean_documents(spark.createDataFrame([(1, f"{wrapped}\n\n{tags}")], "doc_id long, text string")).first()
    assert got["quality"]["clean_text"] == f"{wrapped}\n"


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 90)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_targets(sizes).collect()}
    # weights 5, 2, 1, 5: "a" and null reach their limit, the rest goes 2 to 1
    assert got["a"] == 30 and got[None] == 270
    assert abs(got["b"] - 1200) < 1e-6 and abs(got["c"] - 600) < 1e-6


def test_each_source_gives_its_target(docs):
    mixed = mix_sources(docs, word_count(F.col("text")), F.xxhash64("doc_id", "text"))
    rows = mixed.select("doc_id", "source", "text", "mixture.*").collect()
    assert len(rows) == len(documents())
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len(words(r["text"])) and 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    # rows that are equal in everything share what is left at the cut
    assert all(abs(taken[s] - t) <= 3 for s, t in target.items())


def test_shards_are_even_and_match_the_mixture(docs, spark):
    many = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(6)))).drop("text")
    placed = interleave_shards(many, 7, F.xxhash64("doc_id", "copy"), ["doc_id", "copy"]).collect()
    assert len(placed) == 6 * len(documents())
    by_shard, by_source = defaultdict(list), defaultdict(Counter)
    for r in placed:
        by_shard[r["shard"]].append(r["slot"])
        by_source[r["source"]][r["shard"]] += 1
    assert sorted(by_shard) == list(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    counts = [len(x) for x in by_shard.values()]
    assert max(counts) - min(counts) <= 1
    assert all(max(c[s] for s in range(7)) - min(c[s] for s in range(7)) <= 2 for c in by_source.values())


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    key = F.xxhash64("doc_id", "text")
    assert clean_documents(none).count() == 0
    assert mix_sources(none, word_count(F.col("text")), key).count() == 0
    assert interleave_shards(none, 4, key, ["doc_id"]).count() == 0
