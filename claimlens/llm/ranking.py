"""Ranked lexical search over an inverted index that documents share out in shards.

A shard indexes some megabytes of text on its own.  Its posting
lists are compressed in blocks of 128 documents, and each block records the
largest term count and the shortest document in it, which bound what the block
can add to a score.  A search reads the lists with the largest bounds in full;
once the other lists together can't lift a document into the result, they only
complete the documents met so far, and only blocks that can still matter are
decompressed.  Each task keeps the best documents of its shards, and these meet
at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.storage import rows_per_batch, saved

SHARD_BYTES = 8 << 20
ITEM_BYTES = 8 << 20
# A row of the index has megabytes, so a task reads its shards in small groups.
SHARDS_AT_ONCE = 2
BLOCK = 128
_NO_ID = 2 ** 63 - 1
# Letters A-Z become lower case; every other ASCII character but digits and a-z parts terms.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX = ("shard_docs long, shard_terms long, terms array<binary>, doc_ids binary, lengths binary, sizes binary, "
         "block_ends binary, block_last binary, block_most binary, block_least binary, postings binary")


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of digits, letters and characters beyond ASCII."""
    return text.translate(_FOLD).split() if text else []


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Write numbers below 2 ** 35 with seven bits a byte; also return where each ends."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(size)
    packed = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i in range(5):
        some = size > i
        packed[(ends - size)[some] + i] = values[some] >> 7 * i & 127 | (size[some] > i + 1) << 7
    return packed, ends


def unpack(packed: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    last = np.flatnonzero(packed < 128)
    first = np.concatenate(([0], last[:-1] + 1))
    shift = 7 * (np.arange(len(packed)) - np.repeat(first, last - first + 1))
    return np.add.reduceat((packed & 127).astype(np.int64) << shift, first) if len(packed) else np.empty(0, np.int64)


def _shard(ids: list[int], lengths: list[int], tokens: list[pa.Array]) -> pa.RecordBatch:
    """Index the documents of one shard; ``tokens`` holds their terms in order."""
    coded = pa.concat_arrays(tokens).dictionary_encode()
    length = np.array(lengths, np.int64)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    keys, counts = np.unique(code * len(ids) + np.repeat(np.arange(len(ids)), length), return_counts=True)
    term, doc = keys // len(ids), keys % len(ids)
    sizes = np.bincount(term, minlength=len(coded.dictionary))
    place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    starts = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    # Every block begins with a document's own number, so that it can be read alone.
    gaps[starts] = doc[starts]
    packed, ends = pack(np.stack((gaps, counts), 1).ravel())
    stops = np.append(starts[1:], len(doc))
    packs = (np.array(ids, np.int64), length, sizes, ends[2 * stops - 1], doc[stops - 1],
             np.maximum.reduceat(counts, starts), np.minimum.reduceat(length[doc], starts), packed)
    words = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
    return pa.RecordBatch.from_arrays(
        [pa.array([len(ids)]), pa.array([int(length.sum())]), words, *(pa.array([p.tobytes()], pa.binary()) for p in packs)],
        [part.split()[0] for part in INDEX.split(", ")])


def _build(shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, tokens, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = terms_of(text.as_py())
                if terms:
                    ids.append(_NO_ID if doc_id is None else doc_id)
                    lengths.append(len(terms))
                    tokens.append(pa.array(terms, pa.binary()))
                    held += len(text.as_buffer())
                if held >= shard_bytes:
                    yield _shard(ids, lengths, tokens)
                    ids, lengths, tokens, held = [], [], [], 0
        if ids:
            yield _shard(ids, lengths, tokens)

    return run


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index all documents; one row per shard.  Texts stay where they are read."""
    return saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
                 .mapInArrow(_build(shard_bytes), INDEX), "lexical-index", SHARDS_AT_ONCE)


class _Scoring:
    """The score of a term in a document, in whole numbers."""

    def __init__(self, docs: int, terms: int):
        self.docs, self.terms = docs, terms

    def weight(self, found_in: int) -> int:
        return floor(1000 * log((2 * self.docs + 2) / (2 * found_in + 1)))

    def damping(self, length: np.ndarray) -> np.ndarray:
        """Longer documents need more repeats of a term for the same score."""
        return 20 * (50 + 50 * length * self.docs // self.terms)

    @staticmethod
    def part(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + damping)


def _statistics(asked: pa.Array):
    """Documents with each asked term, its largest count and the shortest document with it, by shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = _Shard(batch.slice(row, 1), asked)
                number = np.flatnonzero(shard.place >= 0)
                spans = [shard.blocks(p) for p in shard.place[number]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number), pa.array(shard.sizes[shard.place[number]]),
                     pa.array([int(shard.most[s].max()) for s in spans], pa.int64()),
                     pa.array([int(shard.least[s].min()) for s in spans], pa.int64())], ["term", "found_in", "most", "least"])

    return run


class _Shard:
    """One shard of the index, with the places of the asked terms in it."""

    def __init__(self, row: pa.RecordBatch, asked: pa.Array):
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(row.column(name)[0].as_buffer(), np.int64)

        found = pc.index_in(asked, value_set=row.column("terms").flatten())
        self.place = found.fill_null(-1).to_numpy(zero_copy_only=False)
        self.sizes, self.most, self.least = numbers("sizes"), numbers("block_most"), numbers("block_least")
        self.first_block = np.concatenate(([0], np.cumsum(-(-self.sizes // BLOCK))))
        if "postings" in row.schema.names:
            self.ids, self.lengths = numbers("doc_ids"), numbers("lengths")
            self.ends, self.last = numbers("block_ends"), numbers("block_last")
            self.postings = np.frombuffer(row.column("postings")[0].as_buffer(), np.uint8)

    def blocks(self, place: int) -> slice:
        return slice(self.first_block[place], self.first_block[place + 1])

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress blocks of one list: documents and term counts."""
        if not len(blocks):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        starts = np.where(blocks > 0, self.ends[blocks - 1], 0)
        if blocks[-1] - blocks[0] + 1 == len(blocks):
            packed = self.postings[starts[0]:self.ends[blocks[-1]]]
        else:
            packed = np.concatenate([self.postings[a:b] for a, b in zip(starts, self.ends[blocks])])
        gaps, counts = unpack(packed).reshape(-1, 2).T
        sums = np.cumsum(gaps)
        first = np.arange(0, len(gaps), BLOCK)
        return sums - np.repeat(sums[first] - gaps[first], BLOCK)[:len(sums)], counts


def _search_shard(shard: _Shard, lists: list[tuple[int, int, int]], scoring: _Scoring, damping: np.ndarray,
                  count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may belong to the ``count`` best, with their scores.

    ``lists`` holds each term's place, weight and bound, largest bound first;
    ``least`` is the score to reach.
    """
    scores = np.zeros(len(shard.ids), np.int64)
    rest = sum(bound for _, _, bound in lists)
    essential = 0
    for place, weight, bound in lists:
        if rest < least:
            break
        docs, counts = shard.read(np.arange(shard.first_block[place], shard.first_block[place + 1]))
        scores[docs] += weight * scoring.part(counts, damping[docs])
        rest -= bound
        essential += 1
        if count <= len(scores) and rest < scores.max():
            least = max(least, int(np.partition(scores, -count)[-count]))
    docs = np.flatnonzero(scores + rest >= max(least, 1))
    found = scores[docs]
    # What the block of each remaining list can add to each document.
    others = []
    for place, weight, _ in lists[essential:]:
        span = shard.blocks(place)
        block = span.start + np.searchsorted(shard.last[span], docs)
        bound = weight * scoring.part(shard.most[span], scoring.damping(shard.least[span]))
        others.append((weight, block, np.append(bound, 0)[block - span.start], span.stop))
    hopes = sum((bound for _, _, bound, _ in others), np.zeros(len(docs), np.int64))
    for i, (weight, block, bound, stop) in enumerate(others):
        keep = found + hopes >= max(least, 1)
        if not keep.all():
            docs, found, hopes = docs[keep], found[keep], hopes[keep]
            others[i:] = [(w, b[keep], h[keep], s) for w, b, h, s in others[i:]]
            weight, block, bound, stop = others[i]
        hopes = hopes - bound
        listed, counts = shard.read(np.unique(block[block < stop]))
        at = np.searchsorted(listed, docs)
        hit = np.flatnonzero(np.append(listed, -1)[at] == docs)
        found[hit] += weight * scoring.part(counts[at[hit]], damping[docs[hit]])
    keep = found >= max(least, 1)
    return shard.ids[docs[keep]], found[keep]


def _search(shared, count: int):
    """Search all shards of a task for all items and return the task's best documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, items, scoring = shared.value
        best = {number: (np.empty(0, np.int64), np.empty(0, np.int64)) for number in items}
        for batch in batches:
            for row in range(batch.num_rows):
                shard = _Shard(batch.slice(row, 1), asked)
                damping = scoring.damping(shard.lengths)
                for number, terms in items.items():
                    ids, scores = best[number]
                    lists = [(shard.place[t], w, b) for t, w, b in terms if shard.place[t] >= 0]
                    more, their = _search_shard(shard, lists, scoring, damping, count,
                                                int(scores[-1]) if len(ids) == count else 1)
                    ids, scores = np.append(ids, more), np.append(scores, their)
                    order = np.lexsort((ids, -scores))[:count]
                    best[number] = ids[order], scores[order]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                ["item", "doc_id", "score"])

    return run


def search(index: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` best documents of an index for every item's text.

    ``items`` has ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; only scores above 0 count, and ties go to the
    smaller doc_id.  An item without terms, or with none that any document has,
    gives no rows.  Items with one item_id are ranked apart.  Items are searched
    in parts of bounded size.
    """
    spark = index.sparkSession
    docs, terms = index.agg(F.sum("shard_docs"), F.sum("shard_terms")).first()
    numbered = saved(items.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = ceil(size / ITEM_BYTES)
    results = []
    for part in range(parts if docs else 0):
        texts = numbered.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).select("item", F.col("text").cast("binary"))
        sought = {r["item"]: set(terms_of(r["text"])) for r in texts.collect()}
        distinct = sorted(set().union(*sought.values()))
        asked, scoring = pa.array(distinct, pa.binary()), _Scoring(docs, terms)
        found = (index.select("terms", "sizes", "block_most", "block_least")
                 .mapInArrow(_statistics(asked), "term long, found_in long, most long, least long")
                 .groupBy("term").agg(F.sum("found_in"), F.max("most"), F.min("least")))
        with rows_per_batch(spark, SHARDS_AT_ONCE):
            known = found.collect()
        bounds = {}
        for term, found_in, most, least in known:
            weight = scoring.weight(found_in)
            bounds[distinct[term]] = (term, weight, int(weight * scoring.part(most, scoring.damping(least))))
        lists = {item: sorted((bounds[t] for t in wanted if t in bounds), key=lambda b: (-b[2], b[0]))
                 for item, wanted in sought.items()}
        shared = spark.sparkContext.broadcast((asked, lists, scoring))
        with rows_per_batch(spark, SHARDS_AT_ONCE):
            hits = saved(index.mapInArrow(_search(shared, count), "item long, doc_id long, score long"), "best-of-tasks")
        shared.destroy()
        results.append(hits)
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    hits = results[0]
    for more in results[1:]:
        hits = hits.unionByName(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """Index ``docs`` (``doc_id``, ``text``) and find the ``count`` best for each item's text.

    A term's weight falls with the number of documents that have it, its repeats
    count less and less, and long documents count less.  NULL and empty texts
    have no terms and are never found.  Rows that share a doc_id, or have none,
    are ranked apart; other columns are ignored.
    """
    return search(build_index(docs), items, count)
