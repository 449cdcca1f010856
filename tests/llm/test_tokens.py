"""Training shards read back to the texts they came from."""

from __future__ import annotations

from collections import Counter

import numpy as np

from claimlens.llm import jobs, tokens
from claimlens.llm.storage import new_folder


def written(spark, docs, length, per_shard, key=2024):
    return tokens.write_training_shards(docs, jobs.tokenizer_path(), new_folder(spark, "shards"),
                                        length, per_shard, key).orderBy("shard").collect()


def sequences(shards, length):
    """The ids of every slot, read from the shards' files."""
    for shard in shards:
        with open(shard.path.removeprefix("file:"), "rb") as file:
            rows = np.frombuffer(file.read(), "<u2").reshape(shard.n_sequences, shard.stride // 2)
        assert not rows[:, length:].any()
        yield from rows[:, :length]


def test_slots_are_a_permutation():
    for total in (1, 2, 5, 1000, 4097):
        slots = tokens.global_slots(np.arange(total), total, 7)
        assert sorted(slots) == list(range(total))
    assert abs(np.corrcoef(slots, np.arange(4097))[0, 1]) < 0.1


def test_shards_hold_every_text(spark):
    rows = [(i, f"text {i} é\n" * (i % 40), 0) for i in range(300)] + [
        (None, None, 0), (7, "again", 0), (900, "long words " * 60_000, 0), (901, " " * 1_200_000 + "!" * 1_200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    shards = written(spark, docs, 64, 1000)
    assert [s.n_sequences for s in shards[:-1]] == [1000] * (len(shards) - 1) and len(shards) > 2
    assert [s.first_slot for s in shards] == [1000 * i for i in range(len(shards))]
    slots = list(sequences(shards, 64))
    # Undoing the permutation gives the documents end to end again.
    order = tokens.global_slots(np.arange(len(slots)), len(slots), 2024)
    stream = np.concatenate([slots[s] for s in order])
    stream = stream[stream != tokens.PAD]
    decode = tokens.load_tokenizer(jobs.tokenizer_path()).decode
    texts = [decode(part[:-1].tolist()) for part in np.split(stream, np.flatnonzero(stream == tokens.END) + 1)[:-1]]
    assert Counter(texts) == Counter(text or "" for _, text, _ in rows)
    assert {i for s in shards for i in s.doc_ids} == {doc_id for doc_id, _, _ in rows}


def test_documents_are_named_once_per_sequence(spark):
    docs = spark.createDataFrame([(i, "some text " * i) for i in range(50)], "doc_id long, text string").coalesce(1)
    shards = written(spark, docs, 16, 8)
    rows = list(sequences(shards, 16))
    # A sequence holds one document more than ends within it, unless it closes with an end.
    parts = sum(int((r == tokens.END).sum()) + int(r[-1] not in (tokens.END, tokens.PAD)) for r in rows)
    assert sum(len(s.doc_ids) for s in shards) == parts


def test_long_texts_are_cut_where_the_ids_stay_the_same():
    encode = tokens.load_tokenizer(jobs.tokenizer_path()).encode_ordinary
    text = "Don't stop  here, 12 more.\n " * 12_000
    parts = list(tokens.text_parts(text))
    assert len(parts) > 3 and "".join(parts) == text
    assert [i for part in parts for i in encode(part)] == encode(text)


def test_white_space_before_words_gets_the_same_ids():
    path = jobs.tokenizer_path()
    encode, fast = tokens.load_tokenizer(path).encode_ordinary, tokens.fast_encoder(path)
    random = np.random.default_rng(5)
    signs = list(" \n\t\u3000\x1c\x85\u200ba1'sL!é東\u0301")
    texts = ["", "  ", "a  b", "def f():\n    return  1\n\n\n", *("".join(random.choice(signs, 25)) for _ in range(5000))]
    assert [fast(t) for t in texts] == [encode(t) for t in texts]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert written(spark, docs, 16, 8) == []


def test_job_writes_files_that_can_be_read_from_any_slot(spark, small_dir):
    for r in jobs.training_shards(spark, small_dir).collect():
        with open(r.path.removeprefix("file:"), "rb") as file:
            file.seek((r.n_sequences - 1) * r.stride)
            assert len(file.read()) == r.stride
