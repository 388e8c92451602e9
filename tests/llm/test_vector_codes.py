"""Vector codes against a brute-force search, and read back."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from gridpress.llm.vector_codes import SlicedEntries, codebook_digest, compress_vectors, restore_vectors

SCHEMA = "vec_id long, code string, embedding array<float>"


def brute_force(vectors, parts, entries, rounds):
    """Codes, errors and codebooks when every entry is compared."""
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        at = squares.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]) if step < rounds else ():
            if (at[:, p] == e).any():
                books[p, e] = whole[at[:, p] == e, p].sum(axis=0) // (at[:, p] == e).sum()
    return ["".join(f"{x:02x}" for x in row) for row in at], squares.min(axis=2).sum(axis=1).tolist(), books


def test_codes_match_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.2, (300, 8)).astype(np.float32)
    vectors[40:90] = vectors[7]
    vectors[90:100] = 0
    vectors[100] = 30_000
    rows = [(i, "x", v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] + [0.0] * 7, [1e30] * 8, [0.5] * 4]
    frame = spark.createDataFrame([*rows, *[(1000 + i, "y", v) for i, v in enumerate(odd)]], SCHEMA).repartition(5)
    codes, books = compress_vectors(frame, parts=4, entries=6, rounds=3)
    expected, errors, exact = brute_force(vectors, 4, 6, 3)
    found = {r["vec_id"]: (r["code_"], r["error"], r["code"]) for r in codes.collect()}
    assert found == {i: (c, e, "x") for i, (c, e) in enumerate(zip(expected, errors))}
    assert (books == exact).all()
    assert codebook_digest(books) == hashlib.sha256(",".join(map(str, exact.reshape(-1))).encode()).hexdigest()
    for r in restore_vectors(codes, books, "code_").collect():
        lost = ((np.array(r["embedding"]) - vectors[r["vec_id"]]) ** 2).sum()
        assert math.sqrt(lost) <= math.sqrt(r["error"]) / 4096 + 0.001


def test_nearest_entry_with_ties_and_far_vectors():
    draw = np.random.default_rng(2)
    entries = draw.integers(-20, 20, (64, 3))
    entries[5] = entries[40]
    vectors = np.concatenate([draw.integers(-25, 25, (2000, 3)), [[1 << 27, 0, 0], [-(1 << 27)] * 3]])
    squares = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
    at, distance = SlicedEntries(entries).nearest(vectors)
    assert (at == squares.argmin(axis=1)).all() and (distance == squares.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    none, _ = compress_vectors(spark.createDataFrame([(1, "x", None)], SCHEMA))
    assert none.count() == 0 and none.columns == ["vec_id", "code", "code_", "error"]
    two, books = compress_vectors(spark.createDataFrame([(None, "x", [0.5] * 8), (None, "x", [0.25] * 8)], SCHEMA))
    assert books.shape == (8, 2, 1) and {r["error"] for r in two.collect()} == {0}
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, "x", [0.5] * 9)], SCHEMA))
