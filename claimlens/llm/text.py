"""Word and shingle hashes shared by the text operators.

Words are hashed by Spark, so that Python workers receive arrays of 64-bit
numbers instead of texts, and runs of words are combined there with NumPy over
a whole Arrow batch at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words in order; NULL counts as an empty text.

    Words are runs of letters, marks and digits, compared in lower case.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def row_id() -> Column:
    """Identity of a document's row: a hash of doc_id and text, as a doc_id may be NULL or shared."""
    return F.xxhash64("doc_id", "text")


def with_copy_numbers(docs: DataFrame) -> DataFrame:
    """All rows, with a ``copy_number`` that tells equal rows without a doc_id apart.

    They are numbered from 1; rows with a doc_id have 0.  Equal rows are counted
    and then repeated, so the numbers don't depend on the order of the input.
    """
    alike = docs.where("doc_id is null").groupBy(*docs.columns).agg(F.count("*").alias("copies"))
    # In two steps, so that no array of numbers grows with the count.
    blocks = alike.withColumn("block", F.explode(F.sequence(F.lit(0), F.expr("(copies - 1) div 1000"))))
    numbers = F.sequence(F.col("block") * 1000 + 1, F.least("copies", F.col("block") * 1000 + 1000))
    return (docs.where("doc_id is not null").withColumn("copy_number", F.lit(0).cast("long"))
            .unionByName(blocks.select(*docs.columns, F.explode(numbers).alias("copy_number"))))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def flat_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow list column of longs as one unsigned array and row offsets."""
    offsets = column.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]


def shingle_hashes(words: np.ndarray, offsets: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within each row, with row offsets.

    A row with fewer words gives one hash of its whole sequence; a row without
    words gives none.
    """
    total, sizes = len(words), np.diff(offsets)
    sums = np.zeros(total, np.uint64)
    inside = max(total - length + 1, 0)
    for j in range(length):
        sums[:inside] = sums[:inside] * _STEP + words[j:inside + j]
    room = np.repeat(offsets[1:], sizes) - np.arange(total)
    keep = room >= length
    for row in np.flatnonzero((sizes > 0) & (sizes < length)):
        start, value = offsets[row], int(sizes[row])
        for word in words[start:offsets[row + 1]].tolist():
            value = (value * int(_STEP) + word) % 2 ** 64
        sums[start], keep[start] = value, True
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    return mix(sums[keep]), np.concatenate(([0], np.cumsum(counts)))
