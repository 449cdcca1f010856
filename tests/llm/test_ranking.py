"""Ranked search against scores computed for every document."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import pyarrow.parquet as pq

from claimlens.llm import ranking
from claimlens.llm.ranking import SHARDS_AT_ONCE, build_index, pack, rank_documents, search, terms_of, unpack

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def every_score(docs: list[tuple], text: str, count: int) -> list[tuple[int, int, int]]:
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    n, total = len(terms), sum(sum(c.values()) for _, c in terms)
    wanted = set(TERM.findall(text.translate(LOWER)))
    weight = {t: floor(1000 * log((2 * n + 2) / (2 * sum(t in c for _, c in terms) + 1))) for t in wanted}
    scores = [(-sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * sum(c.values()) * n // total)))
                    for t in wanted if t in c), i) for i, c in terms]
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:count])]


def test_same_as_scoring_every_document(spark):
    random = np.random.default_rng(11)
    words = np.array([f"w{i}" for i in range(400)] + ["Été", "naïve", "東京"])
    likely = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(random.choice(words, int(random.integers(1, 60)), p=likely / likely.sum()))) for i in range(1500)]
    docs += [(2000, None), (2001, ""), (2002, "... --- !"), (2003, "w1 W1,w1;" * 5000), (2004, "w7"), (2005, "w7")]
    items = [(1, "W0 w1 w2 w50 w77"), (2, "w399 w398 w1 w0 w3 w5"), (3, "w7"), (4, "été 東京 É"), (5, "unseen"), (6, None), (7, "")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item int").repartition(3)
    asked = spark.createDataFrame(items, "item_id int, text string")
    want = [(i, *row) for i, text in items if text for row in every_score(docs, text, 10)]
    assert len(want) >= 40
    for shard_bytes in (5_000, 1 << 25):
        got = search(build_index(table, shard_bytes), asked, 10).collect()
        assert sorted(map(tuple, got)) == want


def test_repeated_ids_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fox"), (5, "red fox"), (5, "red fox"), (6, "blue")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "fox"), ("a", "fox")], "item_id string, text string")
    got = rank_documents(docs, items, 2).collect()
    assert sorted((r["rank"], r.doc_id) for r in got) == [(1, 5), (1, 5), (2, 5), (2, 5)]
    assert sorted(str(r.doc_id) for r in rank_documents(docs, items.limit(1)).collect()) == ["5", "5", "None"]
    assert rank_documents(docs.limit(0), items).collect() == [] == rank_documents(docs, items.limit(0)).collect()


def test_a_task_gets_its_shards_in_small_groups(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"red fox {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    index = build_index(docs, 10)
    groups = []
    for path in index.inputFiles():
        meta = pq.ParquetFile(path.removeprefix("file://")).metadata
        groups += [meta.row_group(i).num_rows for i in range(meta.num_row_groups)]
    assert sum(groups) > 10 and max(groups) <= SHARDS_AT_ONCE

    plain = ranking._search

    def checked(shared, count):
        run, most = plain(shared, count), SHARDS_AT_ONCE

        def bounded(batches):
            for batch in batches:
                assert batch.num_rows <= most
                yield batch

        return lambda batches: run(bounded(batches))

    monkeypatch.setattr(ranking, "_search", checked)
    items = spark.createDataFrame([(1, "fox")], "item_id int, text string")
    assert search(index, items, 5).count() == 5


def test_packed_numbers_and_terms():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 21, 2 ** 28 - 1, 2 ** 28, 2 ** 35 - 1])
    assert unpack(pack(numbers)[0]).tolist() == numbers.tolist()
    text = "".join(map(chr, range(128))) + "Ünï-Code٣ A_b"
    assert [t.decode() for t in terms_of(text.encode())] == TERM.findall(text.translate(LOWER))
