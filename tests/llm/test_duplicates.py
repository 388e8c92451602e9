"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from corpus import SCHEMA, documents, prose, words
from pyspark.sql import functions as F

from gridpress.llm.components import connected_components
from gridpress.llm.decontamination import contaminated_passages, without_contaminated
from gridpress.llm.hashing import word_blocks
from gridpress.llm.near_duplicates import Similarity, near_duplicates, without_near_duplicates
from gridpress.llm.repeated_passages import remove_repeated, repeated_spans

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, n):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()


def brute_components(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_words_and_hashes_do_not_depend_on_their_block():
    texts = [t for _, t, *_ in documents()]
    first = [w for b in word_blocks(pa.array(texts)) for w in np.split(b.hashes, b.bounds[1:-1])]
    again = [next(iter(word_blocks(pa.array([t], pa.string())))).hashes for t in texts]
    assert all((a == b).all() and len(a) == len(words(t)) for a, b, t in zip(first, again, texts, strict=True))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 7), (3, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **dict.fromkeys(range(100, 161), 100), 5: 5, **dict.fromkeys(range(7, 40), 5)
    }


def test_near_duplicates_match_brute_force(docs):
    for like in (Similarity(words=3, percent=85), Similarity(words=3, percent=85, task_shingles=150)):
        want = brute_components([(i, t) for i, t, *_ in documents() if i is not None], 3, 85)
        rows = near_duplicates(docs.select("doc_id", "text"), like).collect()
        assert len(rows) == len(documents())
        for r in rows:
            assert r["component_id"] == want.get(r["doc_id"]) and r["kept"] == (r["doc_id"] == r["component_id"])


def test_a_family_of_near_copies_is_one_group(spark):
    base = prose(1, 200).split(" ")
    # each copy changes its own word, so two copies agree less than each does with the base
    copies = [(i, " ".join([*base[: 4 * i], f"new{i}", f"more{i}", *base[4 * i + 2 :]])) for i in range(1, 40)]
    rows = [(100, " ".join(base)), *copies]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(words=5, percent=93))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == brute_components(rows, 5, 93)


def test_one_row_of_each_group_stays(docs):
    kept = without_near_duplicates(docs.withColumn("kept", F.lit("mine"))).collect()
    want = brute_components([(i, t) for i, t, *_ in documents() if i is not None], 5, 80)
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] is not None) == sorted(set(want.values()))
    assert sum(r["doc_id"] is None for r in kept) == 2 and {r["kept"] for r in kept} == {"mine"}


def test_repeated_passages_match_brute_force(docs):
    rows = documents()
    first: dict = {}
    for i, t, *_ in rows:
        w = words(t)
        for j in range(len(w) - 12):
            if i is not None:
                window = tuple(w[j : j + 13])
                first[window] = min(first.get(window, i), i)
    found = remove_repeated(docs.select("doc_id", "text"), 13).collect()
    want = []
    for i, t, *_ in rows:
        w, gone = words(t), set()
        for j in range(len(w) - 12):
            if i is not None and first[tuple(w[j : j + 13])] < i:
                gone.update(range(j, j + 13))
        text = " ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((i, len(w), len(gone), text, hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert sum(r["n_removed"] for r in found) > 300


def test_a_long_copied_passage_is_one_span(spark):
    passage = prose(5, 2000, vocabulary=100_000).split()
    # other white space, and a part of it in a third document
    texts = [f"{prose(1, 40)} {' '.join(passage)}", "\n".join(["one", "two", *passage, "end"]), " ".join(["x", *passage[500:900]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in repeated_spans(docs).select("doc_id", "start", "n_windows", "source_id", "source_start").collect()}
    assert found == {(1, 2, 2000 - 12, 0, 40), (2, 1, 400 - 12, 0, 540)}


def test_benchmark_items_are_found_and_others_left(spark):
    items = [(i, prose(500 + i, 15 + 3 * i)) for i in range(12)] + [(90, None), (91, ""), (92, "tiny item")]
    edited = items[9][1].split(" ")
    edited[0] = "changed"
    rows = [(i, f"{prose(i, 70)} {items[i][1]} {prose(30 + i, 30)}") for i in range(9)]
    rows += [(20, prose(44, 90) + " " + " ".join(edited)), (21, items[10][1].upper().replace(" ", ", "))]
    clean = [(i, prose(i, 150)) for i in range(30, 40)] + [(50, None), (51, ""), (None, prose(77, 60))]
    docs = spark.createDataFrame(rows + clean, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {*((i, i) for i in range(9)), (20, 9), (21, 10)}
    assert all(r["similarity"] >= 0.8 for r in found)
    kept = without_contaminated(docs.withColumn("item_id", F.lit(1)), benchmark).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept if r["doc_id"]) == sorted(r for r in clean if r[0])
    assert without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == 0
    assert remove_repeated(none).count() == 0
