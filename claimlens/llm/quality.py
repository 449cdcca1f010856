"""Document quality by a regularised quadratic discriminant.

Each class of labelled documents gets a mean and a shrunken covariance over
transformed document statistics; a document's score compares its log densities
under both, from Mahalanobis distances through Cholesky factors that are
computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import saved
from claimlens.llm.text import row_id

FEATURES = ["words", "word_length", "upper", "digits", "marks", "rare_marks", "accents",
            "distinct", "top_word", "echo", "entropy", "line_words"]
WEIGHT_OF_POOLED, WEIGHT_OF_DIAGONAL, WIDEST = 0.1, 0.05, 8.0
EXTRA_WORDS, EXTRA_LETTERS, PLAIN_ENTROPY = 20, 120, 2.9

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_COMMON_MARKS = np.isin(_BYTE, list(b".,;:'\"()-?\n"))
_SPACE = np.isin(_BYTE, list(b" \t\n\v\f\r"))
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_MARK = ~(_LETTER | _DIGIT | _SPACE)


def text_statistics(text: bytes) -> list[float]:
    """Transformed statistics of one whole UTF-8 text, in the order of ``FEATURES``.

    Sizes are logarithms, shares are square roots, which spreads small shares
    and makes both closer to normal.  Shares and entropy are taken of a text
    lengthened by ``EXTRA_WORDS`` plain words, as a few words alone give shares
    that scatter widely whatever the quality.  An empty text has zeros throughout.
    """
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    solid = max(int(counts[~_SPACE].sum()), 1)
    shares = counts[counts > 0] / len(text)
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    echo = sum(a == b for a, b in zip(words, words[1:]))
    n = len(words)
    longer, letters = n + EXTRA_WORDS, solid + EXTRA_LETTERS
    known = len(text) / (len(text) + EXTRA_LETTERS)
    entropy = known * float(-(shares * np.log(shares)).sum()) + (1 - known) * PLAIN_ENTROPY
    return [np.log1p(n), np.log((solid + 5 * EXTRA_WORDS) / longer),
            np.sqrt(counts[_UPPER].sum() / letters), np.sqrt(counts[_DIGIT].sum() / letters),
            np.sqrt(counts[_MARK].sum() / letters),
            np.sqrt(counts[_MARK & ~_COMMON_MARKS].sum() / letters),
            np.sqrt(counts[128:].sum() / letters),
            np.log1p(len(seen) + EXTRA_WORDS) / np.log1p(longer),
            np.sqrt((max(seen.values()) - 1) / longer), np.sqrt(echo / longer), entropy,
            np.log1p(n / (counts[10] + 1))]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_id`` and the array ``stats`` of every text; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(2), "").cast(pa.large_binary())
            stats = pa.array([text_statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], stats], ["doc_id", "row_id", "stats"])

    return (docs.select("doc_id", row_id().alias("row_id"), "text")
            .mapInArrow(run, "doc_id long, row_id long, stats array<double>"))


@dataclass(frozen=True)
class QualityModel:
    """Centre and spread of the statistics, and per class what a score needs.

    ``whiteners`` are inverses of the Cholesky factors of the covariances;
    ``offsets`` hold the log prior minus half the log determinant.
    """

    centre: np.ndarray
    spread: np.ndarray
    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; above one half class 1 is the likelier one."""
        x = _standard(stats, self.centre, self.spread)
        logs = [offset - 0.5 * np.square((x - mean) @ whitener.T).sum(1)
                for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)]
        # The mean difference per statistic keeps far scores apart in double precision.
        return 0.5 + 0.5 * np.tanh((logs[1] - logs[0]) / (2 * stats.shape[1]))


def _standard(stats: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((stats - centre) / spread, -WIDEST, WIDEST)


def fit(labelled: DataFrame) -> QualityModel | None:
    """Fit on all rows of ``stats`` and ``quality`` (0 or 1); other labels are left out.

    Spark adds up counts, sums and products; only these few numbers reach the
    driver process.  Returns None unless both classes have two rows or more.
    """
    size = len(FEATURES)
    rows = labelled.where("quality in (0, 1)")
    columns = [F.col("stats")[i] for i in range(size)]
    scale = rows.agg(*[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if scale[0] is None:
        return None
    centre, spread = np.array(scale[:size]), np.array(scale[size:])
    spread[spread < 1e-9] = 1.0
    x = [F.greatest(F.least((c - float(m)) / float(s), F.lit(WIDEST)), F.lit(-WIDEST))
         for c, m, s in zip(columns, centre, spread)]
    near = rows.select("quality", *[c.alias(f"x{i}") for i, c in enumerate(x)])
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = near.groupBy("quality").agg(
        F.count("*"), *[F.avg(f"x{i}") for i in range(size)],
        *[F.covar_pop(f"x{i}", f"x{j}") for i, j in pairs]).orderBy("quality").collect()
    if len(sums) < 2 or min(r[1] for r in sums) < 2:
        return None
    counts = np.array([r[1] for r in sums], float)
    means = np.array([r[2:2 + size] for r in sums])
    covariances = np.zeros((2, size, size))
    for k, r in enumerate(sums):
        for (i, j), value in zip(pairs, r[2 + size:]):
            covariances[k, i, j] = covariances[k, j, i] = value
    pooled = np.average(covariances, axis=0, weights=counts)
    whiteners, offsets = [], []
    for count, own in zip(counts, covariances):
        mixed = (1 - WEIGHT_OF_POOLED) * own + WEIGHT_OF_POOLED * pooled
        even = np.eye(size) * max(np.trace(mixed) / size, 1e-6)
        factor = np.linalg.cholesky((1 - WEIGHT_OF_DIAGONAL) * mixed + WEIGHT_OF_DIAGONAL * even)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(np.log(count / counts.sum()) - np.log(np.diag(factor)).sum())
    return QualityModel(centre, spread, means, np.array(whiteners), np.array(offsets))


def score(statistics: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id``, ``row_id``, ``score`` and ``predicted`` of every row; without a model all score 0.5."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = batch.column(2).flatten().to_numpy().reshape(-1, len(FEATURES))
            scores = model.score(stats) if model else np.full(len(stats), 0.5)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                ["doc_id", "row_id", "score", "predicted"])

    return statistics.select("doc_id", "row_id", "stats").mapInArrow(
        run, "doc_id long, row_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; labels of held-out documents are not used.

    Returns ``doc_id``, ``row_id``, ``held_out``, ``score`` and ``predicted``
    (1 for a score of one half or more), one row per input row, NULL doc_ids
    included.
    """
    statistics = saved(document_statistics(docs), "statistics")
    known = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id")))
    model = fit(statistics.join(known, "doc_id"))
    return (score(statistics, model)
            .select("doc_id", "row_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
