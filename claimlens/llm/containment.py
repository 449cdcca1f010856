"""Benchmark items contained in documents, by size-partitioned MinHash search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text import flat_lists, shingle_hashes, word_hashes

HASHES = 40
ITEMS_AT_ONCE = 20_000
FEW = 4

# Odd multipliers permute the 64-bit numbers, one permutation per MinHash function.
_MULTIPLIERS = np.random.default_rng(11).integers(0, 2 ** 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Sorted MinHash values and shingle sets of a bounded block of items.

    Items are partitioned by the number of their shingles: a class holds the
    items of more than half its size and at most its size, so that they make up
    a large part of a document window twice that size.  Items of up to ``FEW``
    shingles are looked up by each shingle instead, which misses none.
    """

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.sets, classes, few = {}, defaultdict(list), defaultdict(list)
        for number, (_, shingles) in enumerate(items):
            self.sets[number] = shingles
            if len(shingles) > FEW:
                classes[1 << (len(shingles) - 1).bit_length()].append(number)
            else:
                for shingle in shingles.tolist():
                    few[shingle].append(number)
        self.keys = np.array(sorted(few), np.uint64)
        self.holders = [few[key] for key in self.keys.tolist()]
        self.ids = [item_id for item_id, _ in items]
        self.tables = {}
        for size, numbers in sorted(classes.items()):
            least = np.array([[(self.sets[n] * m).min() for n in numbers] for m in _MULTIPLIERS])
            order = np.argsort(least, axis=1)
            self.tables[size] = np.take_along_axis(least, order, 1), np.array(numbers)[order]

    def _with_few_shingles(self, shingles: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(row, item number) of the small items that share a shingle with a row."""
        if not len(self.keys):
            return set()
        at = np.minimum(np.searchsorted(self.keys, shingles), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[at] == shingles)
        rows = np.searchsorted(offsets, hits, "right") - 1
        pairs = np.unique(np.stack((rows, at[hits]), 1), axis=0).tolist()
        return {(row, number) for row, key in pairs for number in self.holders[key]}

    def matches(self, shingles: np.ndarray, offsets: np.ndarray,
                threshold: float) -> list[tuple[int, int, float]]:
        """(row, item number, containment) of every item found in rows of shingles."""
        found = self._with_few_shingles(shingles, offsets)
        filled = np.flatnonzero(np.diff(offsets))
        if not len(filled):
            return []
        sizes = np.diff(offsets)[filled]
        for size, (values, numbers) in self.tables.items():
            blocks = -(-sizes // size)
            first = np.concatenate(([0], np.cumsum(blocks)))
            rows = np.repeat(np.arange(len(filled)), blocks)
            starts = offsets[filled][rows] + (np.arange(first[-1]) - first[rows]) * size
            joined = rows[1:] == rows[:-1]
            for least, order, multiplier in zip(values, numbers, _MULTIPLIERS):
                window = np.minimum.reduceat(shingles * multiplier, starts)
                window[:-1][joined] = np.minimum(window[:-1], window[1:])[joined]
                left = np.searchsorted(least, window, "left")
                for at in np.flatnonzero(least[np.minimum(left, len(least) - 1)] == window):
                    for place in range(left[at], np.searchsorted(least, window[at], "right")):
                        found.add((int(filled[rows[at]]), int(order[place])))
        results = []
        for row, number in sorted(found):
            inside = np.isin(self.sets[number], shingles[offsets[row]:offsets[row + 1]]).mean()
            if inside >= threshold:
                results.append((row, number, float(inside)))
        return results


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
                    words: int = 5) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` whose item lies inside the document.

    ``containment`` is the share of the item's distinct shingles of ``words``
    words that the whole document holds; pairs of ``threshold`` or more are
    returned.  MinHash values of overlapping document windows propose the
    pairs, or the shingles themselves for small items.  Items are compared in blocks of bounded size, each with all
    documents.  An item with fewer words is one shingle and matches only a
    document of the same words; items and documents without words match
    nothing.  Repeated rows give repeated pairs.
    """
    spark = docs.sparkSession
    hashed = items.select("item_id", word_hashes(F.col("text")).alias("words"))
    blocks = max(ceil(hashed.count() / ITEMS_AT_ONCE), 1)
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("words"))
    results = []
    for block in range(blocks):
        rows = hashed.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        found = []
        for row in rows:
            values = np.array(row["words"], np.int64).view(np.uint64)
            shingles, _ = shingle_hashes(values, np.array([0, len(values)]), words)
            if len(shingles):
                found.append((row["item_id"], np.unique(shingles)))
        if found:
            shared = spark.sparkContext.broadcast(ItemIndex(found))
            results.append(texts.mapInArrow(_search(shared, threshold, words),
                                            "doc_id long, item_id long, containment double"))
    if not results:
        return spark.createDataFrame([], "doc_id long, item_id long, containment double")
    while len(results) > 1:
        results.append(results.pop(0).union(results.pop(0)))
    return results[0]


def _search(shared, threshold: float, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                shingles, offsets = shingle_hashes(*flat_lists(batch.column(1)), words)
                pairs = index.matches(shingles, offsets, threshold)
                rows = [batch.column(0)[row].as_py() for row, _, _ in pairs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows, pa.int64()),
                     pa.array([index.ids[n] for _, n, _ in pairs], pa.int64()),
                     pa.array([share for _, _, share in pairs], pa.float64())],
                    ["doc_id", "item_id", "containment"])

    return run
