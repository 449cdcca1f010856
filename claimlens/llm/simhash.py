"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.storage import saved

SEED = 42
SLICE_BYTES = 1 << 20

# The five primes of the published XXH64 hash function.
P1, P2, P3, P4, P5 = (np.uint64(x) for x in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
    0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

# Upper-case ASCII letters become lower case, ASCII white space a plain space.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[9:14] = 32


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _lane(acc, word):
    return _rotate(acc + word * P2, 31) * P1


def xxh64_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                seed: int = SEED) -> np.ndarray:
    """XXH64 of many byte spans of one buffer at once."""
    data = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    four = np.ndarray((len(data) - 3,), "<u4", data, 0, (1,))
    seed, at = np.uint64(seed), starts.copy()
    with np.errstate(over="ignore"):
        out = np.full(len(starts), seed + P5, np.uint64)
        long = np.flatnonzero(ends - starts >= 32)
        if len(long):
            pos, stop = at[long], ends[long]
            acc = [np.full(len(long), v, np.uint64)
                   for v in (seed + P1 + P2, seed + P2, seed, seed - P1)]
            todo = np.arange(len(long))
            while len(todo):
                here = pos[todo]
                for i in range(4):
                    acc[i][todo] = _lane(acc[i][todo], eight[here + 8 * i])
                pos[todo] += 32
                todo = todo[pos[todo] + 32 <= stop[todo]]
            total = sum(_rotate(a, r) for a, r in zip(acc, (1, 7, 12, 18)))
            for a in acc:
                total = (total ^ _lane(np.uint64(0), a)) * P1 + P4
            out[long], at[long] = total, pos
        out += (ends - starts).astype(np.uint64)
        while len(k := np.flatnonzero(ends - at >= 8)):
            out[k] = _rotate(out[k] ^ _lane(np.uint64(0), eight[at[k]]), 27) * P1 + P4
            at[k] += 8
        k = np.flatnonzero(ends - at >= 4)
        out[k] = _rotate(out[k] ^ four[at[k]].astype(np.uint64) * P1, 23) * P2 + P3
        at[k] += 4
        while len(k := np.flatnonzero(ends > at)):
            out[k] = _rotate(out[k] ^ data[at[k]].astype(np.uint64) * P5, 11) * P1
            at[k] += 1
        out = (out ^ (out >> np.uint64(33))) * P2
        out = (out ^ (out >> np.uint64(29))) * P3
        return out ^ (out >> np.uint64(32))


def _slice_fingerprints(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the UTF-8 texts that lie between ``offsets`` in ``data``."""
    docs = len(offsets) - 1
    result = np.zeros(docs, np.uint64)
    if not len(data):
        return result
    data = FOLD[data]
    word = data != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], word[:-1])) & ~edge[:-1]
    after = np.concatenate((word[1:], [False])) & ~edge[1:]
    first, last = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after)
    if not len(first):
        return result
    keep = word | before  # one space after a word; further white space goes
    place = np.cumsum(keep)
    starts, ends = place[first] - 1, place[last]
    bounds = np.searchsorted(first, offsets)
    words = np.diff(bounds)
    counts = np.where(words >= length, words - length + 1, np.minimum(words, 1))
    full = np.flatnonzero(counts)
    base = np.concatenate(([0], np.cumsum(counts[full])))
    begin = np.repeat(bounds[full] - base[:-1], counts[full]) + np.arange(base[-1])
    finish = begin + np.repeat(np.minimum(words[full], length) - 1, counts[full])
    hashes = xxh64_spans(data[keep], starts[begin], ends[finish])
    prints = np.zeros(len(full), np.uint64)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), base[:-1])
        prints |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    result[full] = prints
    return result


def text_fingerprints(texts: pa.Array, length: int = 4) -> np.ndarray:
    """SimHash fingerprints of an Arrow array of texts, a megabyte or so at a time."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    result, row = np.zeros(len(texts), np.uint64), 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = offsets[row:stop + 1]
        result[row:stop] = _slice_fingerprints(data[part[0]:part[-1]], part - part[0], length)
        row = stop
    return result


def fingerprints(docs: DataFrame, length: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``print`` of each text, as a signed long.

    Words are runs of bytes other than ASCII white space, A-Z in lower case; a
    shingle is ``length`` words joined by spaces, repeats included, or the
    whole sequence of a shorter text.  A bit is set when over half the
    shingles' XXH64 values have it.  NULL and wordless texts have the print 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = text_fingerprints(batch.column(1), length).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def _ball(radius: int, width: int = 32) -> list[int]:
    """All ``width``-bit masks with at most ``radius`` bits set."""
    return [sum(1 << b for b in bits) for n in range(radius + 1)
            for bits in combinations(range(width), n)]


def _bucket_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join every value to the smallest of those it reaches within the bucket."""
    rest = np.unique(values)
    while len(rest) > 1:
        root, wave, rest = rest[0], [rest[0]], rest[1:]
        while wave and len(rest):
            close = np.bitwise_count(rest ^ wave.pop()) <= distance
            found, rest = rest[close], rest[~close]
            wave.extend(found)
            yield from ((value, root) for value in found)


def print_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``distance`` bits apart.

    Two such prints differ in at most half the bits within one 32-bit half.
    Each print is filed under every value in a small Hamming ball around each
    of its halves, so two close halves meet under a common value; complete
    distances are then checked within each value's bucket.  A bucket gives one
    link per member at most, not one per pair.
    """
    masks = _ball(-(-(distance // 2) // 2))
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32)
    balls = F.array(*[F.lit(m) for m in masks]).cast("array<long>")
    filed = (prints.select("print", F.array(low, high).alias("halves"), balls.alias("masks"))
             .select("print", F.posexplode("halves").alias("half", "value"), "masks")
             .select("print", "half", "value", F.explode("masks").alias("mask"))
             .select(F.col("value").bitwiseXOR(F.col("mask"))
                     .bitwiseOR(F.shiftleft(F.col("half").cast("long"), 32)).alias("key"), "print"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            keys, values = np.concatenate((keys, new[0])), np.concatenate((values, new[1]))
            if keys[0] == keys[-1]:
                continue  # the bucket may go on in the next batch
            cut = int(np.searchsorted(keys, keys[-1]))
            yield links(keys[:cut], values[:cut])
            keys, values = keys[cut:], values[cut:]
        yield links(keys, values)

    def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else keys
        ends = np.append(starts[1:], len(keys))
        pairs = starts[ends - starts == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
        a, b = [values[pairs]], [values[pairs + 1]]
        more = [link for s, e in zip(starts, ends) if e - s > 2
                for link in _bucket_links(values[s:e], distance)]
        if more:
            found = np.array(more, np.uint64)
            a.append(found[:, 0])
            b.append(found[:, 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return (filed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, length: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns ``doc_id``, ``print`` and ``component_id``, the smallest doc_id
    reachable over links.  Equal fingerprints are collapsed first, so copies
    cost one row each and never a pair.  Every input row gives one row; a NULL
    doc_id is kept and is never the name of a group that has another member.
    """
    prints = saved(fingerprints(docs, length), "prints")
    classes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    classes = saved(classes, "classes")
    reach = connected_components(print_links(classes.select("print"), distance))
    joined = saved(classes.join(reach.withColumnRenamed("node", "print"), "print")
                   .select("print", "label", "first_id"), "joined")
    names = joined.groupBy("label").agg(F.min("first_id").alias("component_id"))
    linked = joined.join(names, "label").select("print", "component_id")
    alone = classes.join(reach.select(F.col("node").alias("print")), "print", "left_anti")
    groups = saved(linked.union(alone.select("print", "first_id")), "groups")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")
