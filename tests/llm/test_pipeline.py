"""The pipeline's stages one by one, and as a whole."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
import pytest
from corpus import SCHEMA, documents, prose, words


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: clean ones, copies, rejected ones, and one with a benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(4000, 40)
    rows = [(i, prose(1000 + i, 60 + i % 50), "en", f"s{i % 4}" if i % 9 else None, 0) for i in range(600)]
    rows += [(1000 + i, rows[i][1], "en", "s1", 0) for i in range(40)]
    rows += [(2000, f"{prose(1, 50)} {item} {prose(2, 50)}", "en", "s1", 0), (2001, "too short", "en", "s1", 0)]
    rows += [(3000 + i, *r[1:]) for i, r in enumerate(documents())]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_rejected_documents_go_and_clean_ones_stay(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r for r in kept.collect()}
    assert 2001 not in found and set(range(600)) <= set(found)
    assert all(r["n_chars"] == len(r["text"]) for r in found.values())
    assert all(found[r["doc_id"]]["text"] == r["text"] for r in docs.where("doc_id < 600").collect())


def test_mixing_repeats_whole_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600")
    mixed = corpus_pipeline.source_mixing(spark, docs, folder)
    assert mixed.columns == docs.columns
    before, after = defaultdict(int), defaultdict(int)
    for rows, size in ((docs, before), (mixed, after)):
        for r in rows.collect():
            size[r["source"]] += len(words(r["text"]))
    # sources in order weigh 5, 2, 1, 5, 2; the last document of a source is taken whole
    order, everything = ["s0", "s1", "s2", "s3", None], sum(before.values())
    assert all(abs(after[s] - min(w * everything / 15, 3 * before[s])) < 250 for s, w in zip(order, (5, 2, 1, 5, 2)))


def test_copies_of_a_document_stand_in_different_shards(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600")
    placed = corpus_pipeline.sharding(spark, docs.union(docs).union(docs.where("doc_id % 2 = 0")), folder).collect()
    shards, slots, sources = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(int))
    for r in placed:
        shards[r["doc_id"]].append(r["shard"])
        slots[r["shard"]].append(r["slot"])
        sources[r["source"]][r["shard"]] += 1
    assert len(shards) == 600 and all(len(s) == len(set(s)) for s in shards.values())
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(n.values()) - min(n[s] for s in range(40)) <= 2 for n in sources.values())


def test_all_stages_together(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in found}
    assert 2000 not in ids and 2001 not in ids and not ids & set(range(1000, 1040))
    assert len(ids) > 300 and {r["shard"] for r in found} == set(range(40))
