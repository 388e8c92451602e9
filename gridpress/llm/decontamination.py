"""Finding benchmark items inside training documents.

Where a document shares a word group with an item, a window of the item's
size is laid over it. Windows and items get SimHash fingerprints over their
weighted word groups. A table says which items have which value in each
block of their fingerprint: two fingerprints within the allowed distance
are close in at least one block, so looking up near block values finds all
of them. The weighted similarity of the word groups themselves then decides.

A group's weight falls with the number of items that hold it, counted over
the whole benchmark. The benchmark is handed to the tasks in parts of
bounded size, one pass over the documents per part; an item's matches and
scores do not depend on the parts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from gridpress.llm.hashing import Words, mix, word_blocks
from gridpress.llm.tables import stored
from gridpress.session import ship_package

#: UTF-8 bytes of benchmark text that a task holds at a time.
PART_BYTES = 8_000_000
#: Places in which the items holding a word group are counted.
WEIGHT_PLACES = 1 << 20
#: Fingerprints have 128 bits, looked up in 8 blocks of 16.
BITS, BLOCKS = 128, 8


class GroupWeights:
    """Weights of word groups by the number of benchmark items that hold them.

    Counts are kept in a table of fixed size, so groups that share a place
    share a weight, whatever part of the benchmark a task looks at.
    """

    def __init__(self, items: int, counts: np.ndarray) -> None:
        self.table = np.log1p(max(items, 1) / np.maximum(counts, 1)).astype(np.float32)

    def __call__(self, groups: np.ndarray) -> np.ndarray:
        return self.table[groups % np.uint64(len(self.table))].astype(np.float64)


def largest_distance(similarity: float) -> int:
    """Bits in which fingerprints of sets at least this similar may differ.

    With the root of a group's weight as its vote, sets of similarity s have
    vectors with a cosine of 2s / (1 + s) or more, however weights are
    spread. Five standard deviations are added to the expected distance.
    """
    share = math.acos(2 * similarity / (1 + similarity)) / math.pi
    return math.ceil(BITS * share + 5 * math.sqrt(BITS * share * (1 - share)))


class BlockTable:
    """Items of one size in words, by the values of their fingerprint blocks."""

    def __init__(self, fingerprints: np.ndarray, distance: int) -> None:
        self.fingerprints, self.distance = fingerprints, distance
        keys = fingerprints.view(np.uint16) + (np.arange(BLOCKS, dtype=np.uint32) << 16)
        entries, self.place = np.unique(keys, return_inverse=True)
        self.order = np.argsort(self.place.reshape(-1), kind="stable") // BLOCKS
        self.starts = np.searchsorted(np.sort(self.place.reshape(-1)), np.arange(len(entries) + 1))
        self.block, self.value = entries >> 16, (entries & 0xFFFF).astype(np.uint16)

    def near(self, fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and distances of all items within the allowed distance."""
        mine = fingerprint.view(np.uint16)[self.block]
        close = np.flatnonzero(np.bitwise_count(self.value ^ mine) <= self.distance // BLOCKS)
        found = np.unique(np.concatenate([self.order[self.starts[e] : self.starts[e + 1]] for e in close] or [self.order[:0]]))
        distance = np.bitwise_count(self.fingerprints[found] ^ fingerprint).sum(axis=1)
        return found[distance <= self.distance], distance[distance <= self.distance]


class ItemIndex:
    """Benchmark items (id, text), by word groups, size and fingerprint blocks."""

    def __init__(self, rows: list[tuple], weights: GroupWeights, words: int, similarity: float) -> None:
        self.weights, self.words, self.similarity = weights, words, similarity
        by_size: dict[int, list] = defaultdict(list)
        places: dict[int, set] = defaultdict(set)
        for (item, _), (n, groups) in zip(rows, _item_groups([text for _, text in rows], words), strict=True):
            if n:
                by_size[n].append((item, np.unique(groups)))
                for at, g in enumerate(groups.tolist()):
                    places[g].add((n, at))
        self.keys = np.array(sorted(places), dtype=np.uint64)
        flat = [(k, n, at) for k, g in enumerate(self.keys.tolist()) for n, at in sorted(places[g])]
        self.places = np.array(flat, dtype=np.int64).reshape(-1, 3)
        self.firsts = np.searchsorted(self.places[:, 0], np.arange(len(self.keys) + 1))
        distance = largest_distance(similarity)
        self.items = {n: found for n, found in by_size.items()}
        self.tables = {
            n: BlockTable(np.stack([self.fingerprint(groups) for _, groups in found]), distance) for n, found in by_size.items()
        }
        # items shorter than a word group are one group of their own length
        self.widths = sorted({min(n, words) for n in by_size})
        bits = max(16, (32 * len(self.keys)).bit_length())
        self.low = np.uint64((1 << bits) - 1)
        self.maybe = np.zeros(1 << bits, dtype=bool)
        self.maybe[self.keys & self.low] = True

    def fingerprint(self, groups: np.ndarray) -> np.ndarray:
        """SimHash of a set of word groups, as 16 bytes."""
        both = np.stack([groups, mix(groups ^ np.uint64(0x5851F42D4C957F2D))], axis=-1)
        bits = np.unpackbits(both.view(np.uint8), axis=-1)
        votes = np.sqrt(self.weights(groups))
        return np.packbits(2 * (votes @ bits) > votes.sum())

    def matches(self, block: Words) -> Iterator[tuple[int, object, int, int, int, float]]:
        """Text number, item, first word, words, distance and similarity of each match."""
        if len(block.starts) == 0 or not len(self.keys):
            return
        ends = np.repeat(block.bounds[1:], np.diff(block.bounds))
        begins = np.repeat(block.bounds[:-1], np.diff(block.bounds))
        for width in self.widths:
            at = np.flatnonzero(np.arange(len(ends)) + width <= ends)
            groups = block.spans(at, at + width)
            hits = np.flatnonzero(self.maybe[groups & self.low])
            key = np.minimum(np.searchsorted(self.keys, groups[hits]), len(self.keys) - 1)
            real = self.keys[key] == groups[hits]
            hits, key = at[hits[real]], key[real]
            counts = self.firsts[key + 1] - self.firsts[key]
            offsets = np.concatenate(([0], np.cumsum(counts)))
            place = self.places[np.arange(offsets[-1]) + np.repeat(self.firsts[key] - offsets[:-1], counts)]
            hits = np.repeat(hits, counts)
            first = np.maximum(np.minimum(hits - place[:, 2], ends[hits] - place[:, 1]), begins[hits])
            last = np.minimum(first + place[:, 1], ends[hits])
            for size, start, stop in np.unique(np.stack([place[:, 1], first, last], axis=1), axis=0).tolist():
                # a window holds the word groups that lie in it whole
                inside = np.arange(start, stop - width + 1)
                yield from self._compare(block, size, np.unique(block.spans(inside, inside + width)), start, stop)

    def _compare(self, block: Words, size: int, window: np.ndarray, start: int, stop: int) -> Iterator[tuple]:
        for i, distance in zip(*self.tables[size].near(self.fingerprint(window)), strict=True):
            item, groups = self.items[size][i]
            shared = self.weights(np.intersect1d(window, groups, assume_unique=True)).sum()
            score = float(shared / (self.weights(window).sum() + self.weights(groups).sum() - shared))
            if score >= self.similarity:
                text = int(np.searchsorted(block.bounds, start, side="right")) - 1
                yield text, item, start - int(block.bounds[text]), stop - start, int(distance), score


def _words(texts: pa.Array) -> Iterator[Words]:
    return word_blocks(pc.utf8_lower(texts), letters=True)


def _item_groups(texts: list | pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words and the word groups, in order, of each item."""
    for block in _words(pa.array(texts, pa.string()) if isinstance(texts, list) else texts):
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
            starts = np.arange(a, max(b - words + 1, min(a + 1, b)))
            yield b - a, block.spans(starts, np.minimum(starts + words, b))


def group_weights(benchmark: DataFrame, words: int) -> GroupWeights:
    """Weights from one count over the whole benchmark.

    At most ``WEIGHT_PLACES`` counts reach the driver.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(g % np.uint64(WEIGHT_PLACES)) for _, g in _item_groups(batch.column(0), words)]
            # every item with a word is also counted at place -1
            found = np.concatenate([*[h.astype(np.int64) for h in held], np.full(sum(len(h) > 0 for h in held), -1)])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["place"])

    counts = np.zeros(WEIGHT_PLACES + 1, dtype=np.int64)
    for r in benchmark.select("text").mapInArrow(places, "place long").groupBy("place").count().collect():
        counts[r["place"]] = r["count"]
    return GroupWeights(int(counts[-1]), counts[:-1])


def item_indexes(benchmark: DataFrame, words: int, similarity: float) -> Iterator[tuple[ItemIndex, int]]:
    """The benchmark (item_id, text) as indexes over PART_BYTES or so each,
    with the number of parts."""
    weights = group_weights(benchmark, words)
    parts = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for part in range(parts):
        mine = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        yield ItemIndex([tuple(r) for r in mine.collect()], weights, words, similarity), parts


def _settled(done: DataFrame, parts: int) -> DataFrame:
    """A result that no longer needs its index, so that the driver never has
    to hold those of all parts."""
    return stored(done, "benchmark-part") if parts > 1 else done


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Where documents hold benchmark items, one row per document row and item.

    ``docs`` has (doc_id, text), ``benchmark`` (item_id, text). Returns
    doc_id, item_id, start_word, n_words, distance (bits of 128) and
    similarity of the best window. Words are lower-cased runs without ASCII
    punctuation. Null, empty or wordless texts match nothing. An item
    shorter than ``words`` is one word group, found anywhere; a text shorter
    than an item's word groups is not compared with it.
    """
    ship_package(docs.sparkSession)
    item_type = benchmark.schema["item_id"].dataType
    schema = f"doc_id long, item_id {item_type.simpleString()}, start_word int, n_words int, distance int, similarity double"

    def search(docs: DataFrame, index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple, tuple] = {}
                for block in _words(batch.column(1)):
                    for text, item, *rest in index.matches(block):
                        key = (block.first + text, item)
                        if key not in best or rest[-1] > best[key][-1]:
                            best[key] = tuple(rest)
                rows = pa.array([row for row, _ in best], pa.int64())
                start, n, distance, score = zip(*best.values(), strict=True) if best else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        pa.array([item for _, item in best], to_arrow_type(item_type)),
                        pa.array(start, pa.int32()),
                        pa.array(n, pa.int32()),
                        pa.array(distance, pa.int32()),
                        pa.array(score, pa.float64()),
                    ],
                    ["doc_id", "item_id", "start_word", "n_words", "distance", "similarity"],
                )

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    result = None
    for index, parts in item_indexes(benchmark, words, similarity):
        found = _settled(search(docs, index), parts)
        result = found if result is None else result.union(found)
    return result


def without_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` whose ``text`` holds no benchmark item, unchanged.

    Items shorter than ``words`` drop nothing: phrases of so few words occur
    without any leak.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def clean(docs: DataFrame, index: ItemIndex) -> DataFrame:
        index.widths = [w for w in index.widths if w == words]

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for block in _words(batch.column(at)):
                    for text, *_ in index.matches(block):
                        clean[block.first + text] = False
                yield batch.filter(pa.array(clean))

        return docs.mapInArrow(keep, docs.schema)

    for index, parts in item_indexes(benchmark, words, similarity):
        docs = _settled(clean(docs, index), parts)
    return docs
