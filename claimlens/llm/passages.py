"""Removal of passages that repeat across documents, by sliding sentence spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.simhash import FOLD, xxh64_spans
from claimlens.llm.storage import saved
from claimlens.llm.text import with_copy_numbers

SENTENCES, WORDS = 3, 20
REACH, LONGEST = 3, 10
SLICE_BYTES = 1 << 20
LAST = 2 ** 63 - 1  # stands for a missing doc_id in the order of documents

# Odd multipliers of two rolling hashes, with their inverses modulo 2 ** 64.
_KEYS = [(np.uint64(m), np.uint64(pow(m, -1, 2 ** 64))) for m in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)]


def sentence_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which words end a sentence, so that equal passages are cut in equal places wherever they stand.

    Words with ``.``, ``!`` or ``?`` and the last words of lines come first; of those
    within ``REACH`` words of each other, the one with the smallest hash ends a
    sentence and the others don't.  Where there are none, any word may end one.  In
    texts that repeat a word over and over, its last repetition and every word
    ``LONGEST`` words after an end do so too.
    """
    stops = np.isin(data[ends - 1], list(b".!?"))
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    stops[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
    rank = (words >> np.uint64(1)) | (~stops).astype(np.uint64) << np.uint64(63)
    near = np.lib.stride_tricks.sliding_window_view(np.pad(rank, REACH, constant_values=2 ** 64 - 1), REACH)
    # Of equal neighbours only the first ends a sentence.
    stops = (rank < near[:len(rank)].min(1)) & (rank <= near[REACH + 1:].min(1))
    again = words[1:] == words[:-1]
    stops[2:-1] |= again[1:-1] & again[:-2] & ~again[2:]
    places = np.arange(len(rank))
    past = places - np.maximum.accumulate(np.where(stops, places, 0))
    return stops | ((past > 0) & (past % LONGEST == 0))


def spans_of(data: np.ndarray, offsets: np.ndarray, sentences: int, least: int) -> tuple[np.ndarray, ...]:
    """Runs of sentences in the texts between ``offsets``: text, start, end and two hashes of each."""
    folded = FOLD[data]
    solid = folded != 32
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & ~(np.concatenate(([False], solid[:-1])) & ~edge[:-1]))
    ends = np.flatnonzero(solid & ~(np.concatenate((solid[1:], [False])) & ~edge[1:])) + 1
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    words = xxh64_spans(folded, starts, ends)
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = sentence_ends(data, starts, ends, words)
    stops[:-1] |= rows[1:] > rows[:-1]
    stops[-1] = True
    after = np.flatnonzero(stops) + 1  # the word after each sentence
    first = np.concatenate(([0], after[:-1]))
    last = np.maximum(np.arange(len(first)) + sentences - 1, np.searchsorted(after, first + least))
    inside = last < len(first)
    first, last = first[inside], after[last[inside]]
    inside = rows[first] == rows[last - 1]
    first, last = first[inside], last[inside]
    hashes = []
    with np.errstate(over="ignore"):
        for key, inverse in _KEYS:
            powers = np.cumprod(np.full(len(words), key))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers)))
            hashes.append((sums[last] - sums[first]) * np.cumprod(np.full(len(words), inverse))[first])
    texts = rows[first]
    stop = np.append(starts, offsets[-1])[last]
    return (texts, starts[first] - offsets[texts], np.minimum(stop, offsets[texts + 1]) - offsets[texts],
            hashes[0].view(np.int64), hashes[1].view(np.int64))


def sentence_spans(docs: DataFrame, sentences: int = SENTENCES, least: int = WORDS) -> DataFrame:
    """Every run of at least ``sentences`` sentences and ``least`` words, one from each sentence on.

    ``docs`` has ``doc_id``, ``text_id`` and ``text``.  Returns ``doc_id``, ``text_id``, ``start`` and ``end`` in UTF-8 bytes, and a
    128-bit hash.  A-Z count as lower case, and white space of any length is alike.
    """
    names = ["doc_id", "text_id", "start", "end", "hash_1", "hash_2"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data, row = np.frombuffer(texts.buffers()[2] or b"", np.uint8), 0
            while row < len(texts):
                stop = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
                stop = min(max(stop, row + 1), len(texts))
                part = offsets[row:stop + 1]
                found = spans_of(data[part[0]:part[-1]], part - part[0], sentences, least)
                places = pa.array(found[0] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(places), batch.column(1).take(places),
                     *[pa.array(x.astype(np.int32)) for x in found[1:3]], *map(pa.array, found[3:])], names)
                row = stop

    return (docs.where("text != ''").select("doc_id", "text_id", "text")
            .mapInArrow(run, "doc_id long, text_id long, start int, `end` int, hash_1 long, hash_2 long"))


def remove_repeated_passages(docs: DataFrame, sentences: int = SENTENCES, least: int = WORDS) -> DataFrame:
    """Cut out the sentences that lie in a repeat of an earlier run of sentences.

    The first occurrence of a run, by doc_id and then by place, stays; every
    other one goes, within a document too.  Returns ``doc_id``, the remaining
    ``text`` (NULL becomes empty) and ``n_removed``, the number of characters
    cut, one row per input row.  Documents without a doc_id come last, by a hash
    of their text; rows that share a doc_id and a text are cut alike.  The spans are made
    twice, since that is cheaper than to keep them all on disk.
    """
    docs = (with_copy_numbers(docs.select("doc_id", "text"))
            .withColumn("text_id", F.xxhash64("text", "copy_number")))
    placed = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST)))
    spans = sentence_spans(placed, sentences, least)
    spot = F.struct("doc_id", "text_id", "start")
    # As a table of its own, so that Spark can split the spans of a very common passage in the join.
    repeated = saved(spans.groupBy("hash_1", "hash_2").agg(F.count("*").alias("n"), F.min(spot).alias("first"))
                     .where("n > 1").select("hash_1", "hash_2", "first"), "repeated-spans")
    cuts = (spans.join(repeated, ["hash_1", "hash_2"]).where(spot != F.col("first"))
            .groupBy(F.col("doc_id").alias("cut_id"), F.col("text_id").alias("cut_text"))
            .agg(F.collect_set(F.struct("start", "end")).alias("cuts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            gone = np.zeros(len(texts), np.int32)
            for row in np.flatnonzero(batch.column(2).is_valid().to_numpy(zero_copy_only=False)):
                whole, kept, at = texts[row].encode(), [], 0
                for start, end in sorted((c["start"], c["end"]) for c in batch.column(2)[row].as_py()):
                    if end > at:
                        kept.append(whole[at:max(start, at)])
                        at = end
                left = b"".join([*kept, whole[at:]]).decode()
                texts[row], gone[row] = left, len(texts[row]) - len(left)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(gone)],
                                             ["doc_id", "text", "n_removed"])

    same = (F.coalesce("doc_id", F.lit(LAST)) == F.col("cut_id")) & (F.col("text_id") == F.col("cut_text"))
    return (docs.join(cuts, same, "left").select("doc_id", "text", "cuts")
            .mapInArrow(run, "doc_id long, text string, n_removed int"))
