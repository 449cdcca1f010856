"""SimHash grouping against a word-by-word and pair-by-pair version."""

from __future__ import annotations

import os

import numpy as np
import xxhash

from claimlens.llm import simhash
from claimlens.llm.components import connected_components
from tests.conftest import data_root


def plain_print(text: str | None, length: int = 4) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + length]) for i in range(max(len(words) - length + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], distance: int) -> dict[int, int]:
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    label = list(range(len(ids)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= distance) + i + 1:
            a, b = sorted((root(i), root(int(j))))
            label[b] = a
    return {ids[i]: ids[root(i)] for i in range(len(ids))}


def test_groups_match_all_pairs(spark):
    docs = spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_print(t) for i, t in texts.items()}
    assert {i: r.print % 2 ** 64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints, 4)


def test_links_of_dense_and_distant_prints(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 6, dtype=np.uint64)
    values = {int(b) for b in base}
    for b in base:
        for n in (1, 3, 4, 5, 6) * 12:
            flips = sum(1 << int(x) for x in rng.choice(64, n, replace=False))
            values.add(int(b) ^ flips)
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    links = simhash.print_links(spark.createDataFrame([(v,) for v in signed], "print long"), 4)
    got = {r.node: r.label for r in connected_components(links).collect()}
    want = plain_groups({v: v % 2 ** 64 for v in signed}, 4)
    assert {v: got.get(v, v) for v in signed} == want


def test_odd_rows_have_defined_groups(spark):
    # Texts made up for the test: no words, copies, odd white space, a very long text.
    rows = [(7, None, 1), (3, "", 2), (5, " \t\n", 3), (9, "One two", 4), (8, "one\x0btwo", 5),
            (None, "one two", 6), (11, "ab cd " * 60_000, 7), (11, "ab cd " * 60_000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int")
    got = sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect(),
                 key=lambda r: (r[0] is None, r[0]))
    assert [tuple(r) for r in got] == [(3, 3), (5, 3), (7, 3), (8, 8), (9, 8), (11, 11), (11, 11), (None, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (9, 9)], "a long, b long")
    got = {r.node: r.label for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
