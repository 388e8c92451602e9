"""Compressing vectors into short codes, one codebook entry per part.

Vectors become whole numbers and are cut into equal parts. Each part's
codebook is refined in rounds: every part moves to its nearest entry, and
entries move to the mean of their parts. Tasks add up their own parts first,
so only sums per entry travel.

The nearest entry is found with bit masks. For each dimension the entries'
coordinates are sorted, and a prefix mask says which entries lie before each
place. A radius around a vector selects a range per dimension; the ranges'
masks, joined by AND, leave the entries in a box around the vector. If the
nearest of these lies within the radius it is the nearest of all, else the
radius doubles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StringType, StructField, StructType

from gridpress.llm.columns import fresh_name
from gridpress.session import ship_package

#: Components beyond this have squared distances that 64 bits cannot hold.
LARGEST = float(1 << 15)
SCALE = 4096


class SlicedEntries:
    """Up to 64 codebook entries, sliced by dimension for exact searches."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.prefixes = np.zeros((len(entries) + 1, entries.shape[1]), dtype=np.uint64)
        self.prefixes[1:] = np.bitwise_or.accumulate(bits, axis=0)
        apart = np.sqrt(((entries[:, None].astype(float) - entries[None]) ** 2).sum(axis=2))
        self.radius = max(1, int(np.median(apart) / 2))

    def within(self, vectors: np.ndarray, radius: int) -> np.ndarray:
        """Mask of the entries that differ by at most ``radius`` in every dimension."""
        masks = np.full(len(vectors), ~np.uint64(0))
        for d in range(vectors.shape[1]):
            column, prefix = self.coordinates[:, d], self.prefixes[:, d]
            low = np.searchsorted(column, vectors[:, d] - radius, side="left")
            high = np.searchsorted(column, vectors[:, d] + radius, side="right")
            masks &= prefix[high] & ~prefix[low]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, ties to the lower one, and its squared distance."""
        found = np.zeros(len(vectors), dtype=np.int64)
        distance = np.zeros(len(vectors), dtype=np.int64)
        left, radius = np.arange(len(vectors)), self.radius
        numbers = np.arange(len(self.entries), dtype=np.uint64)
        while len(left):
            mine = vectors[left]
            row, entry = np.nonzero(self.within(mine, radius)[:, None] >> numbers & np.uint64(1))
            squares = np.full((len(left), len(numbers)), np.iinfo(np.int64).max)
            squares[row, entry] = ((mine[row] - self.entries[entry]) ** 2).sum(axis=1)
            best = squares.argmin(axis=1)
            least = squares[np.arange(len(left)), best]
            sure = least <= radius * radius
            found[left[sure]], distance[left[sure]] = best[sure], least[sure]
            left, radius = left[~sure], radius * 2
        return found, distance


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """One row of floored, scaled components per vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, width)


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers.

    Components beyond ``LARGEST`` count as not finite.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, vector: str, order: Sequence[str]) -> np.ndarray:
    """Codebooks as an array (part, entry, component) from usable vectors.

    The first ``entries`` vectors by ``order`` start the codebooks. What
    reaches the driver per round is one sum per component of each entry.
    """
    first = vectors.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in order], vector).limit(entries)
    start = [r[0] for r in first.select(vector).collect()]
    if not start:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    width = len(start[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = pa.array([v for v in start if len(v) == width], pa.list_(pa.float64()))
    books = whole_numbers(start, width).reshape(len(start), parts, -1).transpose(1, 0, 2).copy()
    fitting = vectors.where(F.size(vector) == width).select(vector)
    for _ in range(rounds):
        sliced = [SlicedEntries(book) for book in books]

        def add_up(batches: Iterator[pa.RecordBatch], sliced: list = sliced) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((parts, len(sliced[0].entries)), dtype=np.int64)
            sums = np.zeros((*counts.shape, width // parts), dtype=np.int64)
            for batch in batches:
                own = whole_numbers(batch.column(0), width).reshape(batch.num_rows, parts, -1)
                for p, book in enumerate(sliced):
                    at, _ = book.nearest(own[:, p])
                    counts[p] += np.bincount(at, minlength=counts.shape[1])
                    np.add.at(sums[p], at, own[:, p])
            used = np.argwhere(counts > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used[:, 0], pa.int32()),
                    pa.array(used[:, 1], pa.int32()),
                    pa.array(counts[counts > 0], pa.int64()),
                    pa.array(sums[counts > 0].tolist(), pa.list_(pa.int64())),
                ],
                ["part", "entry", "n", "sums"],
            )

        found = fitting.mapInArrow(add_up, "part int, entry int, n long, sums array<long>")
        totals = found.groupBy("part", "entry").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(d))) for d in range(width // parts)]).alias("sums")
        )
        for r in totals.collect():
            books[r["part"], r["entry"]] = [total // r["n"] for total in r["sums"]]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str) -> DataFrame:
    """Replace each usable vector by its ``code`` and the ``error`` of coding it.

    All other columns stay; vectors of another length than the codebooks' are
    left out. A code has two hex digits per part, the error is the squared
    distance summed over the parts. Both are renamed with trailing
    underscores if taken.
    """
    parts, width = len(books), books.shape[0] * books.shape[2]
    keep = [c for c in vectors.columns if c != vector]
    sliced = [SlicedEntries(book) for book in books] if width else []
    code, error = fresh_name(vectors, "code"), fresh_name(vectors, "error")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = whole_numbers(batch.column(len(keep)), width).reshape(batch.num_rows, parts, -1)
            found = [book.nearest(own[:, p]) for p, book in enumerate(sliced)]
            text = np.stack([at for at, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            codes = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            errors = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                [*keep, code, error],
            )

    schema = StructType([*[vectors.schema[c] for c in keep], StructField(code, StringType()), StructField(error, LongType())])
    columns = [F.col(f"`{c}`") for c in [*keep, vector]]
    return vectors.where(F.size(vector) == width).select(*columns).mapInArrow(encode, schema)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    vector: str = "embedding",
    order: Sequence[str] = ("vec_id",),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that read them.

    Rows whose vector is null, or holds a null, NaN, infinite or very large
    component (see ``LARGEST``), are left out. So are vectors of another
    length than the first by ``order``. Fewer vectors than ``entries`` give
    smaller codebooks, none give an empty result. Repeated rows count each.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook holds 1 to 64 entries")
    ship_package(vectors.sparkSession)
    good = vectors.where(usable(F.col(vector)))
    books = fit_codebooks(good, parts, entries, rounds, vector, order)
    return encode_vectors(good, books, vector), books


def restore_vectors(codes: DataFrame, books: np.ndarray, code: str = "code", vector: str = "embedding") -> DataFrame:
    """Add the vector that each code stands for, up to the coding error."""
    listed = [[[(x + 0.5) / SCALE for x in entry] for entry in book] for book in books.tolist()]
    entries = F.lit(np.array(listed).reshape(-1).tolist()).cast(ArrayType(FloatType()))
    size, per_book = books.shape[2], books.shape[1] * books.shape[2]

    def part(p: int) -> Column:
        entry = F.conv(F.substring(code, 2 * p + 1, 2), 16, 10).cast("int")
        return F.slice(entries, entry * size + p * per_book + 1, size)

    return codes.withColumn(vector, F.concat(*[part(p) for p in range(len(books))]))


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
