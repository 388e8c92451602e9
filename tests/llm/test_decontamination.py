"""Benchmark items in documents against laying every window over every text."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from corpus import prose

from gridpress.llm import decontamination
from gridpress.llm.decontamination import BlockTable, contaminated_passages, largest_distance, without_contaminated


def tokens(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").lower())


def groups(words, width):
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(docs, benchmark, least=0.8, words=5):
    """Best similarity of each document and item, over all windows of the item's size."""
    items = [(i, tokens(t)) for i, t in benchmark if tokens(t)]
    held = {}
    for _, w in items:
        for g in groups(w, min(len(w), words)):
            held[g] = held.get(g, 0) + 1
    weight = lambda found: sum(np.log1p(len(items) / held.get(g, 1)) for g in found)
    best = {}
    for doc, text in docs:
        body = tokens(text)
        for item, w in items:
            width = min(len(w), words)
            mine = groups(w, width)
            for start in range(max(len(body) - len(w), 0) + 1):
                window = groups(body[start : start + len(w)], width)
                score = weight(window & mine) / weight(window | mine)
                if score >= least:
                    best[doc, item] = max(best.get((doc, item), 0), score)
    return best


@pytest.fixture(scope="module")
def inputs():
    draw = random.Random(8)
    template = prose(500, 25)
    benchmark = [(i, prose(600 + i, draw.randrange(6, 50))) for i in range(25)]
    benchmark += [(100 + i, f"{template} {prose(700 + i, 8)}") for i in range(12)]
    benchmark += [(200, "Two words"), (201, "single"), (202, "a four word item"), (203, None), (204, " -- "), (205, "w1a " * 9)]
    docs = []
    for i in range(220):
        item = draw.choice(benchmark[:37])[1].split()
        for _ in range(draw.randrange(3)):
            item[draw.randrange(len(item))] = "changed"
        docs.append((i, f"{prose(i, draw.randrange(40))} {' '.join(item)} {prose(900 + i, draw.randrange(40))}"))
    docs += [(300, "here are TWO, words in the middle"), (301, "single"), (302, None), (303, ""), (304, "w1a " * 30)]
    docs += [(305, "it ends with a four word item"), (306, benchmark[3][1][:60]), (307, f"{prose(5, 400)} {benchmark[4][1]}")]
    return docs, benchmark


def test_matches_are_those_of_every_window(spark, inputs, monkeypatch):
    docs, benchmark = inputs
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    expected = brute_force(docs, benchmark)
    assert len(expected) > 60

    def scores():
        return {(r["doc_id"], r["item_id"]): round(r["similarity"], 5) for r in contaminated_passages(frame, items).collect()}

    whole = scores()
    assert whole == {k: round(float(v), 5) for k, v in expected.items()}
    kept = {r["doc_id"] for r in without_contaminated(frame, items).collect()}
    short = {200, 201, 202}
    assert kept == {d for d, _ in docs} - {d for d, item in expected if item not in short}
    # a benchmark read in many parts gives the same scores
    monkeypatch.setattr(decontamination, "PART_BYTES", 900)
    assert scores() == whole
    assert {r["doc_id"] for r in without_contaminated(frame, items).collect()} == kept


def test_block_table_finds_all_fingerprints_within_the_distance():
    draw = np.random.default_rng(3)
    items = draw.integers(0, 256, (300, 16), dtype=np.uint8)
    items[7] = items[200]
    table = BlockTable(items, largest_distance(0.8))
    for i in range(300):
        bits = np.unpackbits(items[i])
        bits[draw.choice(128, draw.integers(0, 60), replace=False)] ^= 1
        asked = np.packbits(bits)
        distance = np.bitwise_count(items ^ asked).sum(axis=1)
        found, far = table.near(asked)
        assert found.tolist() == np.flatnonzero(distance <= table.distance).tolist()
        assert far.tolist() == distance[found].tolist()
