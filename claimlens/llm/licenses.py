"""License notices in documents, by winnowed fingerprints and banded alignment."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text import flat_lists, shingle_hashes, word_hashes

GRAM, WINDOW, BAND = 3, 4, 6

# Notices of common public licenses, as their publishers word them.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": """you may not use this file except in compliance with the License. You may
obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-notice": """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met""",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "all-rights-reserved": "All rights reserved.",
}

_MARKS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] == "M")
# Runs of letters, marks and digits, as ``word_hashes`` has them; Python's \w leaves marks out.
_WORD = re.compile(rf"(?:[^\W_]++|[{_MARKS}]++)+")


def winnow(hashes: np.ndarray, window: int = WINDOW) -> set[int]:
    """The smallest hash of every ``window`` neighbours: few, and shared by equal passages."""
    if len(hashes) <= window:
        return set(hashes.tolist()) if len(hashes) < window else {int(hashes.min())}
    return set(np.lib.stride_tricks.sliding_window_view(hashes, window).min(1).tolist())


class TemplateIndex:
    """Inverted index from winnowed fingerprints to places in the templates."""

    def __init__(self, templates: dict[str, str], hashes: dict[str, list[int]]):
        self.words = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, values in hashes.items():
            words = np.array(values, np.int64).view(np.uint64)
            grams, _ = shingle_hashes(words, np.array([0, len(words)]), GRAM)
            chosen = winnow(grams)
            for place, gram in enumerate(grams.tolist()):
                if gram in chosen:
                    self.places[gram].append((name, place))
        self.keys = np.array(sorted(self.places), np.uint64)


def align(template: list[str], words: list[str], first: int,
          band: int = BAND) -> tuple[int, int, int]:
    """Align a template with the words around ``first``, where its start is expected.

    Returns the number of template words matched in order, and the first and
    last matched word.  Only places within ``band`` words of the expected
    diagonal are compared, so the work grows with the template alone.
    """
    best: dict[int, tuple[int, int, int]] = {}
    for i, wanted in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        left = (0, -1, -1)
        for j in range(max(first + i - band, 0), min(first + i + band + 1, len(words))):
            above, corner = best.get(j, (0, -1, -1)), best.get(j - 1, (0, -1, -1))
            score = max(above, left, key=lambda s: (s[0], s[1]))
            if words[j] == wanted and corner[0] + 1 > score[0]:
                score = (corner[0] + 1, corner[1] if corner[0] else j, j)
            row[j] = left = score
        best = row
    return max(best.values(), key=lambda s: (s[0], s[1]), default=(0, -1, -1))


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None,
                  coverage: float = 0.8) -> DataFrame:
    """All notices in whole texts that cover a template's words to ``coverage`` or more.

    Templates are a short list given by the caller.  Returns ``doc_id``,
    ``license``, ``coverage`` (matched share of the template's words) and the
    notice's ``start`` and ``end`` in code points, one row per notice; several
    templates may match the same words.  NULL and empty texts have none.
    """
    templates = templates or TEMPLATES
    spark = docs.sparkSession
    rows = (spark.createDataFrame(list(templates.items()), "name string, text string")
            .select("name", word_hashes(F.col("text"))).collect())
    shared = spark.sparkContext.broadcast(TemplateIndex(templates, {r[0]: r[1] for r in rows}))
    schema = "doc_id long, license string, coverage double, start long, `end` long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                grams, offsets = shingle_hashes(*flat_lists(batch.column(2)), GRAM)
                at = np.minimum(np.searchsorted(index.keys, grams), len(index.keys) - 1)
                hits = np.flatnonzero(index.keys[at] == grams)
                rows = np.searchsorted(offsets, hits, "right") - 1
                found = []
                for row in np.unique(rows):
                    places = hits[rows == row]
                    found += [(batch.column(0)[row].as_py(), *notice) for notice in notices(
                        index, batch.column(1)[row].as_py(), places - offsets[row],
                        grams[places].tolist(), coverage)]
                columns = list(zip(*found)) or [[]] * 5
                types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 ["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text", word_hashes(F.col("text")).alias("words")).mapInArrow(run, schema)


def notices(index: TemplateIndex, text: str, places: np.ndarray, grams: list[int],
            coverage: float) -> list[tuple[str, float, int, int]]:
    """Align the templates that share fingerprints with a text at the diagonals of their hits."""
    tokens = list(_WORD.finditer(text))
    words = [m.group().lower() for m in tokens]
    starts = {(name, int(place) - offset)
              for place, gram in zip(places, grams) for name, offset in index.places[gram]}
    found, last = [], {}
    for name, first in sorted(starts):
        template = index.words[name]
        matched, begin, end = align(template, words, first)
        if matched >= coverage * len(template) and begin > last.get(name, -1):
            last[name] = end
            found.append((name, matched / len(template), tokens[begin].start(), tokens[end].end()))
    return found
