"""Hard negatives: vectors of another label that score just below an anchor's positives.

Rows are laid out in Parquet blocks along a Hilbert curve within each label, and
every block has a zone map: the least and largest value of each component.
Interval arithmetic over a zone map bounds the scores that an anchor can reach
in a block, so an anchor reads only blocks that can hold scores in its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.cells import cell_by_cell, lengths, list_matrix, packed_matrix, packed_rows, runs
from claimlens.llm.storage import saved

BLOCK_ROWS = 8_192
MOST_BLOCKS = 16_384
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
SCALE = 256
_ROWS = 256
_HIT = "array<struct<vec_id:long,score:long>>"


def hilbert_order(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place along the Hilbert curve of each cell of a grid with 2 ** ``bits`` steps a dimension.

    Takes one row of coordinates per cell (Skilling, "Programming the Hilbert
    curve", 2004).  Neighbours on the curve are neighbours in the grid.
    """
    x = cells.T.astype(np.int64).copy()
    step = 1 << (bits - 1)
    while step > 1:
        for axis in x:
            on = axis & step != 0
            swapped = np.where(on, 0, (x[0] ^ axis) & (step - 1))
            x[0] ^= np.where(on, step - 1, swapped)
            axis ^= swapped
        step >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    step = 1 << (bits - 1)
    while step > 1:
        turned ^= np.where(x[-1] & step != 0, step - 1, 0)
        step >>= 1
    x ^= turned
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn components into whole numbers and place the vectors along the curve."""
    for batch in batches:
        points = np.floor(SCALE * list_matrix(batch.column("embedding")))
        size = np.sqrt(np.square(points).sum(1))
        keep = size < 2 ** 31
        points, size = points[keep], size[keep]
        # Directions of random vectors spread by 1 / sqrt(dimensions); three times that fills the grid.
        spread = points[:, :CURVE_DIMENSIONS] * np.sqrt(points.shape[1]) / (3 * np.maximum(size, 1)[:, None])
        grid = ((np.clip(spread, -1, 1) + 1) / 2 * (2 ** CURVE_BITS - 1)).astype(np.int64)
        rest = batch.drop_columns(["embedding"]).filter(pa.array(keep))
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(hilbert_order(grid, CURVE_BITS)), packed_rows(points.astype("<i4"))],
                                         [*rest.schema.names, "place", "point"])


def _zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Least and largest label and component of each block that a task reads."""
    found: dict[int, list] = {}
    for batch in batches:
        blocks, labels = batch.column("block").to_numpy(), batch.column("label").to_numpy()
        points = packed_matrix(batch.column("point"), "<i4") if batch.num_rows else None
        for block in np.unique(blocks).tolist():
            mine = blocks == block
            zone = [labels[mine].min(), labels[mine].max(), points[mine].min(0), points[mine].max(0)]
            old = found.get(block, zone)
            found[block] = [f(a, b) for f, a, b in zip((min, max, np.minimum, np.maximum), old, zone)]
    columns = zip(*([b, low, high, least.tobytes(), most.tobytes()] for b, (low, high, least, most) in found.items()))
    names = ["block", "low_label", "high_label", "least", "most"]
    yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in columns], names) if found else pa.RecordBatch.from_pylist(
        [], pa.schema([*((n, pa.int64()) for n in names[:3]), *((n, pa.binary()) for n in names[3:])]))


class ZoneMap:
    """Bounds of all blocks; its size is bounded by the number of blocks."""

    def __init__(self, blocks: DataFrame):
        rows = blocks.mapInArrow(_zones, "block long, low_label long, high_label long, least binary, most binary").collect()
        # A block that two tasks read has two zones.
        self.block = np.array([r["block"] for r in rows])
        self.low_label, self.high_label = (np.array([r[c] for r in rows]) for c in ("low_label", "high_label"))
        self.least, self.most = (np.stack([np.frombuffer(r[c], "<i4") for r in rows]).astype(float) for c in ("least", "most"))

    def score_bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest score that each point can have with any vector of each block."""
        up, down = np.maximum(points, 0).astype(float), np.minimum(points, 0).astype(float)
        # Sums of doubles may be off in the last places.
        slack = 1e-12 * (np.abs(points) @ np.maximum(np.abs(self.least), np.abs(self.most)).T)
        return up @ self.least.T + down @ self.most.T - slack, up @ self.most.T + down @ self.least.T + slack


def window(score: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest whole number from ``low`` to ``high`` percent of a score."""
    hundreds, rest = score // 100, score % 100
    return hundreds * low - (-rest * low // 100), hundreds * high + rest * high // 100


def _choose(zones: ZoneMap, low: int, high: int):
    """Send each anchor to the blocks it must read.

    Without positives these are the blocks that may hold its label; with them,
    those that may hold another label and a score in one of its windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                labels = batch.column("label").to_numpy()[:, None]
                if "positives" not in batch.schema.names:
                    reads = (zones.low_label <= labels) & (labels <= zones.high_label)
                else:
                    least, most = zones.score_bounds(packed_matrix(batch.column("point"), "<i4"))
                    reads = np.zeros(least.shape, bool)
                    for below, above in _windows(batch, low, high):
                        reads |= (most >= below[:, None]) & (least <= above[:, None])
                    reads &= (zones.low_label != labels) | (zones.high_label != labels)
                rows, zone = np.nonzero(reads)
                # Two zones of one block are one visit.
                visits = np.unique(np.stack((rows, zones.block[zone])), axis=1)
                sent = batch.take(pa.array(visits[0]))
                yield pa.RecordBatch.from_arrays([pa.array(visits[1], pa.int32()), pa.array(np.ones(len(sent), bool)), *sent.columns],
                                                 ["cell", "visits", *sent.schema.names])

    return run


def _windows(batch: pa.RecordBatch, low: int, high: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """One score window for the first positive of each anchor, one for the second, and so on.

    An anchor with fewer positives has empty windows at the end.
    """
    scores = [[p["score"] for p in positives] for positives in batch.column("positives").to_pylist()]
    for i in range(max(map(len, scores), default=0)):
        has = np.array([len(s) > i for s in scores])
        below, above = window(np.array([s[i] if len(s) > i else 0 for s in scores], np.int64), low, high)
        yield np.where(has, below, 1), np.where(has, above, 0)


def _scores(anchors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products, in the fastest numbers that hold them."""
    bound = np.sqrt(np.square(anchors.astype(float)).sum(1).max() * np.square(points.astype(float)).sum(1).max())
    kind = np.float32 if bound < 2 ** 24 else np.float64 if bound < 2 ** 53 else np.int64
    return anchors.astype(kind) @ points.astype(kind).T


def _top(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``count`` best allowed scores of each row: rows, places and scores; ties go to the first place."""
    never = -np.inf if scores.dtype.kind == "f" else np.iinfo(np.int64).min
    left = np.where(allowed, scores, never)
    rows = np.arange(len(left))
    for _ in range(min(count, left.shape[1])):
        best = left.argmax(1)
        value = left[rows, best]
        some = value > never
        yield rows[some], best[some], value[some].astype(np.int64)
        left[rows, best] = never


def _read(count: int, low: int, high: int):
    """Score the anchors that visit a block and keep the best rows for each anchor or window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for cell, visits, batch in runs(batches):
            if cell != number:
                number, parts, block = cell, [], None
            if not visits:
                parts.append(batch)
                continue
            if block is None:
                table = pa.Table.from_batches(parts).sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
                block = {c: table.column(c).to_numpy() for c in ("vec_id", "label", "row")}
                block["point"] = packed_matrix(table.column("point"), "<i4")
            for start in range(0, batch.num_rows, _ROWS):
                yield from _hits(batch.slice(start, _ROWS), block, count, low, high)

    return run


def _hits(anchors: pa.RecordBatch, block: dict, count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    scores = _scores(packed_matrix(anchors.column("point"), "<i4"), block["point"])
    row = anchors.column("row").to_numpy()
    same = anchors.column("label").to_numpy()[:, None] == block["label"]
    if "positives" in anchors.schema.names:
        found = [(i, hit) for i, (below, above) in enumerate(_windows(anchors, low, high))
                 for hit in _top(scores, ~same & (scores >= below[:, None]) & (scores <= above[:, None]), count)]
    else:
        found = [(0, hit) for hit in _top(scores, same & (row[:, None] != block["row"]), count)]
    for i, (rows, places, values) in found:
        yield pa.RecordBatch.from_arrays([pa.array(row[rows]), pa.array(np.full(len(rows), i, np.int32)),
                                          pa.array(block["vec_id"][places]), pa.array(values)], ["row", "number", "vec_id", "score"])


def _best(blocks: DataFrame, anchors: DataFrame, zones: ZoneMap, count: int, low: int, high: int) -> DataFrame:
    """Read the chosen blocks and merge what they hold: the best ``count`` rows per anchor and window, ranked."""
    schema = f"cell int, visits boolean, {', '.join(f'{n} {t}' for n, t in anchors.dtypes)}"
    visits = anchors.mapInArrow(_choose(zones, low, high), schema)
    chosen = [r["cell"] for r in visits.select("cell").distinct().collect()]
    residents = blocks.where(F.col("block").isin(chosen)).select(
        F.col("block").cast("int").alias("cell"), F.lit(False).alias("visits"), *blocks.columns)
    rows = residents.unionByName(visits, allowMissingColumns=True).drop("block", "anchor")
    cells = int(zones.block.max()) + 1
    if "positives" in anchors.columns:
        rows = rows.withColumn("positives", F.coalesce("positives", F.array().cast(_HIT)))
    hits = cell_by_cell(rows, cells, _read(count, low, high), "row long, number int, vec_id long, score long")
    order = Window.partitionBy("row", "number").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels just below that positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns serve
    only in ``anchors``, the condition that picks anchor rows.  A component x
    counts as floor(256 x), and a score is the inner product of two rows.  The
    ``positives`` best other rows with an anchor's label are its positives.  Of
    the rows with another label that score from ``low`` to ``high`` percent of
    a positive, the ``negatives`` best are returned.  Ties go to the smaller
    vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows without a vec_id, a label or a
    vector, or with NULL or non-finite components, take no part; nor do vectors
    longer than 2**31 after scaling, whose scores fit no 64-bit number.  Vectors
    are compared with those of the same number of components.  Rows that share
    a vec_id are different rows.  A positive without a fitting row gives no row.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
        vector.alias("embedding"))
    sizes = {r[0]: r[1] for r in rows.groupBy(F.size("embedding")).count().collect()}
    results = [_mine(rows.where(F.size("embedding") == size), count, positives, negatives, low, high, block_rows)
               for size, count in sorted(sizes.items())]
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, results) if results else vectors.sparkSession.createDataFrame([], schema)


def _mine(rows: DataFrame, count: int, positives: int, negatives: int, low: int, high: int, block_rows: int) -> DataFrame:
    points = rows.mapInArrow(_scaled, "vec_id long, label long, anchor boolean, place long, point binary")
    order = ["label", "place", "vec_id"]
    # The vec_id splits a stretch of equal vectors over blocks.
    blocks = saved(points.repartitionByRange(min(ceil(count / block_rows), MOST_BLOCKS), *order).sortWithinPartitions(*order)
                   .select(F.spark_partition_id().cast("long").alias("block"), F.monotonically_increasing_id().alias("row"),
                           "vec_id", "label", "anchor", "point"), "vector-blocks")
    zones = ZoneMap(blocks)
    anchors = blocks.where("anchor").select("row", "vec_id", "label", "point")
    near = _best(blocks, anchors, zones, positives, low, high)
    # Arrays of a few positives; their order gives each a number.
    near = saved(near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives"))
                 .select("row", F.transform("positives", lambda p: F.struct(p["vec_id"], p["score"])).cast(_HIT).alias("positives")),
                 "positives")
    asked = anchors.join(near, "row")
    found = _best(blocks, asked, zones, negatives, low, high)
    numbered = asked.select("row", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("number", "positive"))
    return found.join(numbered, ["row", "number"]).select(
        "anchor_id", F.col("positive.vec_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
