"""Near-duplicate vectors by an exact range join in a metric space.

Unit vectors with a cosine of at least c lie at most sqrt(2 - 2c) apart.  Some
vectors serve as pivots, and every vector belongs to the cell of its nearest
pivot.  By the triangle inequality a vector can only match residents of cells
that its distances to the pivots leave in reach; it visits those, and each cell
is then joined on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.cells import cell_by_cell, lengths, list_matrix, packed_matrix, packed_rows, runs, usable
from claimlens.llm.components import connected_components
from claimlens.llm.storage import saved

CELL_VECTORS = 4_096
MOST_PIVOTS = 4_096
_MARGIN = 1e-6
_ROWS = 512


def _named_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale vectors to length one and name each by a hash of its components."""
    for batch in batches:
        if batch.num_rows:
            values = list_matrix(batch.column(1))
            units = values / np.abs(values).max(1)[:, None]
            units /= np.sqrt(np.square(units).sum(1))[:, None]
            names = [xxhash.xxh3_64_intdigest(v.tobytes()) - 2 ** 63 for v in values]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.int64()), packed_rows(units)],
                                             ["vec_id", "node", "unit"])


def _distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))


def _place(pivots: np.ndarray):
    """Give each vector the cell of its nearest pivot and its distance from it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _distances(packed_matrix(batch.column("unit"), "<f8"), pivots)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))],
                    [*batch.schema.names, "home", "away"])

    return run


def _visit(pivots: np.ndarray, nearest: np.ndarray, farthest: np.ndarray, home_of: np.ndarray, reach: float):
    """Send each vector to its own cell as a resident and to the cells within reach as a visitor.

    ``home_of`` names the pivot of every cell, as a pivot with many vectors has
    several.  Of two cells in reach of each other only one receives the visit,
    so that every pair meets once.
    """
    cells = len(home_of)
    shares = np.bincount(home_of, minlength=len(pivots))
    first = np.cumsum(shares) - shares

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                away = _distances(packed_matrix(batch.column("unit"), "<f8"), pivots)
                home = batch.column("home").to_numpy()
                node = batch.column("node").to_numpy()
                own = first[home] + node % shares[home]
                near = ((away >= nearest - reach) & (away <= farthest + reach)
                        & (away <= batch.column("away").to_numpy()[:, None] + 2 * reach))
                ahead = (own[:, None] - np.arange(cells)) % cells
                goes = near[:, home_of] & ((2 * ahead < cells) | ((2 * ahead == cells) & (own < cells // 2)[:, None]))
                goes[np.arange(len(own)), own] = True
                rows, cell = np.nonzero(goes)
                sent = batch.select(["node", "copies", "unit"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell, pa.int32()), pa.array(cell != own[rows]), *sent.columns],
                    ["cell", "visits", "node", "copies", "unit"])

    return run


class _Cell:
    """Residents of one cell, with their links so far and a label for those already connected."""

    def __init__(self, size: int):
        self.units, self.nodes, self.copies = np.empty((0, size)), np.empty(0, np.int64), np.empty(0, np.int64)
        self.links, self.labels = np.empty(0, np.int64), np.empty(0, np.int64)

    def meet(self, batch: pa.RecordBatch, stays: bool, least: float) -> Iterator[tuple]:
        """Compare a batch with the residents; yield nodes, link counts and connections."""
        units = packed_matrix(batch.column("unit"), "<f8")
        nodes, copies = batch.column("node").to_numpy(), batch.column("copies").to_numpy()
        before = len(self.nodes)
        if stays:
            self.units = np.concatenate((self.units, units))
            self.nodes, self.copies = np.append(self.nodes, nodes), np.append(self.copies, copies)
            self.links = np.append(self.links, np.zeros(len(nodes), np.int64))
            self.labels = np.append(self.labels, np.arange(before, before + len(nodes)))
        for start in range(0, len(nodes), _ROWS):
            near = units[start:start + _ROWS] @ self.units.T >= least
            if stays:
                near &= np.arange(len(self.nodes)) < before + start + np.arange(len(near))[:, None]
            rows = np.flatnonzero(near.any(1))
            if not len(rows):
                continue
            near = near[rows]
            self.links += copies[start + rows] @ near
            found = near @ self.copies
            if stays:
                self.links[before + start + rows] += found
            else:
                yield nodes[start + rows], found, None
            for row, hits in zip(start + rows, near):
                # One connection for each group of residents that were apart so far.
                labels, places = np.unique(self.labels[hits], return_index=True)
                yield np.full(len(labels), nodes[row]), None, self.nodes[np.flatnonzero(hits)[places]]
                if stays:
                    self.labels[before + row] = labels[0]
                if len(labels) > 1:
                    self.labels[np.isin(self.labels, labels)] = labels.min()


def _join(least: float):
    """Link counts (``links``) and connections (``other``) of the vectors that meet in each cell."""
    def batch_of(nodes, links, other) -> pa.RecordBatch:
        empty = pa.nulls(len(nodes), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(nodes), empty if links is None else pa.array(links),
                                           empty if other is None else pa.array(other)], ["node", "links", "other"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, cell = None, None
        for now, visits, batch in runs(batches):
            if now != number:
                if cell is not None:
                    yield batch_of(cell.nodes[cell.links > 0], cell.links[cell.links > 0], None)
                number, cell = now, _Cell(len(batch.column("unit")[0].as_py()) // 8)
            parts = list(cell.meet(batch, not visits, least))
            for counts in (True, False):
                same = [p for p in parts if (p[2] is None) == counts]
                if same:
                    nodes, values = np.concatenate([p[0] for p in same]), np.concatenate([p[1 if counts else 2] for p in same])
                    yield batch_of(nodes, values if counts else None, None if counts else values)
        if cell is not None:
            yield batch_of(cell.nodes[cell.links > 0], cell.links[cell.links > 0], None)

    return run


def _links(points: DataFrame, least: float, cell_vectors: int) -> DataFrame:
    """Link counts and connections among distinct unit vectors of one length."""
    spark = points.sparkSession
    total, smallest = points.agg(F.count("*"), F.min("node")).first()
    pivots = min(ceil(total / cell_vectors), MOST_PIVOTS)
    # Nodes are hashes, so those below a bound are a random choice of about as many as wanted.
    bound = max(int(pivots / total * 2 ** 64) - 2 ** 63, smallest)
    chosen = points.where(F.col("node") <= min(bound, 2 ** 63 - 1)).select("node", "unit").collect()
    pivots = np.array([np.frombuffer(r["unit"]) for r in sorted(chosen)])
    placed = saved(points.mapInArrow(_place(pivots), "node long, copies long, unit binary, home int, away double"),
                   "placed-vectors")
    sizes = placed.groupBy("home").agg(F.count("*").alias("n"), F.min("away"), F.max("away")).collect()
    # A pivot without vectors of its own (a copy of another) has nothing to visit.
    nearest, farthest = np.full(len(pivots), np.inf), np.full(len(pivots), -np.inf)
    shares = np.zeros(len(pivots), int)
    for home, count, low, high in sizes:
        nearest[home], farthest[home], shares[home] = low, high, ceil(count / (2 * cell_vectors))
    home_of = np.repeat(np.arange(len(pivots)), shares)
    reach = sqrt(max(2 - 2 * least, 0)) + _MARGIN
    rows = placed.mapInArrow(_visit(pivots, nearest, farthest, home_of, reach),
                             "cell int, visits boolean, node long, copies long, unit binary")
    return cell_by_cell(rows, len(home_of), _join(least), "node long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """Links and groups of vectors whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per row given: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest vec_id reachable by links, its own
    included) and ``kept`` (whether that is its own).  Vectors that are NULL,
    empty or zero or hold NULL or non-finite components link with nothing, and
    vectors of different lengths never link.  Rows that share a vec_id count
    apart.  A row without a vec_id takes part too; its group has no id if no
    other row of it has one.

    Equal vectors are joined once and counted by their number.  Pairs are
    counted where they meet and not written out: a group of near copies yields
    only as many connections as hold it together.
    """
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", values.alias("embedding"))
    schema = "vec_id long, node long, unit binary"
    named = [rows.where(usable(F.col("embedding")) & (F.size("embedding") == size)).mapInArrow(_named_units, schema)
             for size in lengths(F.col("embedding"), rows)]
    useless = rows.where(~usable(F.col("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                              F.col("vec_id").alias("component_id"))
    if not named:
        return useless.withColumn("kept", F.lit(True))
    found, all_points = [], []
    for part in named:
        points = saved(part.groupBy("node", "unit").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")),
                       "distinct-vectors")
        all_points.append(points.select("node", "copies", "first_id"))
        found.append(_links(points.select("node", "copies", "unit"), least, cell_vectors))
    found = saved(reduce(DataFrame.unionByName, found), "vector-links")
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("links is not null").groupBy("node").agg(F.sum("links").alias("links"))
    # Only vectors with a copy or a link differ from the rest; the others keep their own id.
    linked = saved(reduce(DataFrame.unionByName, all_points).join(groups, "node", "left").join(counts, "node", "left")
                   .where("copies > 1 or label is not null")
                   .select("node", "first_id", F.coalesce("label", "node").alias("label"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "linked-vectors")
    ids = linked.groupBy("label").agg(F.min("first_id").alias("component_id"))
    known = linked.join(ids, "label").select("node", "n_links", "component_id")
    usable_rows = reduce(DataFrame.unionByName, named).select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
    return usable_rows.unionByName(useless).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
