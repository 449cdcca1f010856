"""Token sequences in training order, as fixed-stride binary shards."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.storage import saved

END, PAD = 50256, 50257  # ids that the vocabularies of 50,256 pieces leave free
# How these vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same without its look-ahead, which is faster.  It takes a run of white space whole,
# where the other leaves the last character before a word to that word.
_PLAIN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}+")
LONGEST = 100_000
ROUNDS = 6
_ROW_BITS = 33  # Spark numbers rows as the partition's number, then 33 bits of position
_GAP = "\0\0"  # follows every sequence in a shard


def feistel(values: np.ndarray, half_bits: int, key: int) -> np.ndarray:
    """Permute the numbers below ``4 ** half_bits`` by a keyed Feistel network."""
    mask = np.uint64((1 << half_bits) - 1)
    left, right = values >> np.uint64(half_bits), values & mask
    with np.errstate(over="ignore"):
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * 0x9E3779B97F4A7C15 + turn) % 2 ** 64)) \
                * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
    return (left << np.uint64(half_bits)) | right


def global_slots(ordinals: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of sequences numbered 0 to ``total`` - 1: a keyed permutation of the same numbers.

    Numbers that the network sends to ``total`` or beyond go through it again
    until they land below (cycle walking), so no slot is used twice.
    """
    half_bits = max(((total - 1).bit_length() + 1) // 2, 1)
    slots = feistel(ordinals.astype(np.uint64), half_bits, key)
    while len(far := np.flatnonzero(slots >= np.uint64(total))):
        slots[far] = feistel(slots[far], half_bits, key)
    return slots.astype(np.int64)



def load_tokenizer(path: str, pattern: str = PATTERN):
    """The byte-level tokenizer of a rank file: lines of a piece in base 64 and its id."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def fast_encoder(path: str) -> Callable[[str], list[int]]:
    """Encode texts to the ids that ``load_tokenizer`` gives, in about three quarters of the time."""
    encode = load_tokenizer(path, _PLAIN).encode_ordinary

    def run(text: str) -> list[int]:
        ids, at = [], 0
        for space in _RUN.finditer(text):
            if space.end() < len(text):
                ids += encode(text[at:space.end() - 1])
                at = space.end() - 1
        return ids + encode(text[at:])

    return run


def text_parts(text: str) -> Iterator[str]:
    """Cut a very long text where the pattern does so too, as its search runs out of stack on long runs.

    Parts end before a single space between words; a run of ``LONGEST`` characters
    without one is cut anywhere, which changes its ids but not the text they stand for.
    """
    at = 0
    while len(text) - at > LONGEST:
        tail = at + LONGEST - 1000
        spaces = [m.start() for m in re.finditer(r"(?<=\S) (?=\S)", text[tail:at + LONGEST])]
        stop = tail + spaces[-1] if spaces else at + LONGEST
        yield text[at:stop]
        at = stop
    yield text[at:]


def token_sequences(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Pack the documents' token ids end to end into sequences of ``length`` ids.

    Each document ends with the end-of-text id, so NULL and empty texts give that
    id alone.  Only the last sequence of a task is filled up, with the padding id.
    Returns ``doc_ids``, the documents with ids in the sequence in their order, and
    ``data``, the ids as 16-bit little-endian numbers.  ``tokenizer`` is the path of
    a rank file that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = fast_encoder(tokenizer)
        # The ids not yet in a sequence, their documents, and where these start.
        rest, owners, starts = np.zeros(0, "<u2"), pa.array([], pa.int64()), np.zeros(0, np.int64)

        def cut(count: int) -> pa.RecordBatch:
            edges = np.arange(count + 1) * length
            first = np.searchsorted(starts, edges[:-1], "right") - 1
            sizes = np.searchsorted(starts, edges[1:], "left") - first
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            inside = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)
            data = [row.tobytes() for row in rest[:count * length].reshape(count, length)]
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), owners.take(pa.array(inside))),
                 pa.array(data, pa.binary())], ["doc_ids", "data"])

        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            # Slices of a megabyte or so, or of one longer text, bound the ids in memory.
            sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) >> 20
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(texts)]
            for start, stop in zip(cuts, cuts[1:]):
                ids = [np.array([i for part in text_parts(text) for i in encode(part)] + [END], "<u2")
                       for text in texts[start:stop].to_pylist()]
                ends = len(rest) + np.cumsum([0, *map(len, ids)])
                rest, starts = np.concatenate((rest, *ids)), np.concatenate((starts, ends[:-1]))
                owners = pa.concat_arrays([owners, batch.column(0)[start:stop]])
                if count := len(rest) // length:
                    yield cut(count)
                    kept = len(starts) if len(rest) == count * length else \
                        int(np.searchsorted(starts, count * length, "right")) - 1
                    rest, owners, starts = rest[count * length:], owners[kept:], starts[kept:] - count * length
        if len(rest):
            rest = np.concatenate((rest, np.full(length - len(rest), PAD, "<u2")))
            yield cut(1)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_ids array<long>, data binary"))


def with_slots(sequences: DataFrame, key: int) -> tuple[DataFrame, int]:
    """Give every sequence of a table a slot of the training order; also returns their number.

    Row numbers are fixed by writing them with the table; counts per written
    partition then make them dense, without a sort.
    """
    table = saved(sequences.withColumn("row_id", F.monotonically_increasing_id()), "sequences")
    counts = (table.groupBy(F.shiftright("row_id", _ROW_BITS).alias("dealt")).count()
              .orderBy("dealt").collect())
    total, firsts = 0, {}
    for dealt, count in counts:
        firsts[dealt], total = total, total + count
    numbers = np.array(sorted(firsts), np.int64)
    before = np.array([firsts[n] for n in numbers], np.int64)
    names = [*sequences.columns, "slot"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_ids = batch.column(batch.num_columns - 1).to_numpy()
            dealt = np.searchsorted(numbers, row_ids >> _ROW_BITS)
            ordinals = before[dealt] + (row_ids & ((1 << _ROW_BITS) - 1))
            slots = pa.array(global_slots(ordinals, total, key))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], slots], names)

    schema = T.StructType([*sequences.schema.fields, T.StructField("slot", T.LongType())])
    return table.mapInArrow(run, schema), total



def in_order(placed: DataFrame, per_shard: int, shards: int) -> DataFrame:
    """Bring sequences to their shards, one partition each, sorted by slot.

    The sequences that a batch sends to the same shard travel as one compressed
    block.  Returns ``slot`` and ``data``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            slots = batch.column(0).to_numpy()
            order = np.argsort(slots)
            slots, data = slots[order], batch.column(1).take(pa.array(order)).to_pylist()
            starts = np.flatnonzero(np.diff(slots // per_shard, prepend=-1))
            stops = [*starts[1:].tolist(), len(slots)]
            yield pa.RecordBatch.from_arrays(
                [pa.array((slots[starts] // per_shard).astype(np.int32)),
                 pa.array([slots[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
                 pa.array([press.compress(b"".join(data[a:b])) for a, b in zip(starts, stops)], pa.binary())],
                ["shard", "slots", "block"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        for batch in batches:
            for packed, block in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                slots, data = np.frombuffer(packed, np.int64), press.decompress(block)
                size = len(data) // len(slots)
                rows = [data[at:at + size] for at in range(0, len(data), size)]
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(rows, pa.binary())], ["slot", "data"])

    return (placed.select("slot", "data").mapInArrow(pack, "shard int, slots binary, block binary")
            .repartitionById(shards, F.col("shard"))
            .mapInArrow(unpack, "slot long, data binary").sortWithinPartitions("slot"))


def write_training_shards(docs: DataFrame, tokenizer: str, folder: str, length: int = 512,
                          per_shard: int = 32_768, key: int = 2024) -> DataFrame:
    """Write all sequences in training order as binary shards, one file each, to a new ``folder``.

    The sequence of slot s is the 2 * ``length`` bytes at ``s % per_shard`` times
    the stride in shard ``s // per_shard``, so a reader resumes at any slot
    without an index; two zero bytes follow each sequence.  Spark writes and
    commits the files, wherever its own tables can lie.  Returns a row per file:
    ``shard``, ``first_slot``, ``n_sequences``, ``stride`` in bytes, ``path``, and
    ``doc_ids``, the documents in the shard in slot order, once per sequence.  Only
    the last shard may be shorter.  An empty table gives no shards.  Raise
    ``per_shard`` for large corpora: a task writes one shard, and sorts it on disk
    where it must.
    """
    placed, total = with_slots(token_sequences(docs, tokenizer, length), key)
    shard, stride = F.floor(F.col("slot") / per_shard), 2 * length + len(_GAP)
    (in_order(placed, per_shard, max(-(-total // per_shard), 1)).select(F.col("data").cast("string"))
     .write.option("lineSep", _GAP).text(folder))
    # A task writes the shard of its own number, which Spark puts into the file's name.
    files = (docs.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
             .where("length > 0")
             .select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("shard"), "path"))
    rows = (placed.groupBy(shard.alias("shard"))
            .agg(F.count("*").cast("int").alias("n_sequences"),
                 F.array_sort(F.collect_list(F.struct("slot", "doc_ids"))).alias("rows")))
    return rows.join(files, "shard").select(
        "shard", (F.col("shard") * per_shard).alias("first_slot"), "n_sequences",
        F.lit(stride).alias("stride"), F.flatten("rows.doc_ids").alias("doc_ids"), "path")
