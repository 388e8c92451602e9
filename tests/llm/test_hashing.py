"""Word hashes do not depend on how texts are cut into blocks, and long texts need little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents

from gridpress.llm import hashing


def word_hashes(texts):
    return [block.hashes.tolist() for block in hashing.word_blocks(pa.array(texts))]


def test_blocks_of_any_size_give_the_same_hashes(monkeypatch):
    texts = [t for _, t, *_ in documents()] + ["a" * 5000 + " b", "x" * 997]
    whole = sum(word_hashes(texts), [])
    assert len(set(whole)) > 400
    for size in (64, 1000):
        monkeypatch.setattr(hashing, "BLOCK_BYTES", size)
        assert sum(word_hashes(texts), []) == whole


@pytest.mark.parametrize("text", ["some words of a very long text " * 700_000, "y" * 21_000_000])
def test_long_texts_need_little_memory(text):
    column = pa.array([text])
    word_hashes(["warm up"])
    tracemalloc.start()
    (block,) = hashing.word_blocks(column)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    words = len(block.starts)
    assert np.diff(block.bounds).tolist() == [words] and peak < 8 * len(text) + 60 * words
