"""Vectors that visit cells of other vectors, joined cell by cell.

A cell is a group of rows of bounded size.  Its own rows, the residents, come
first in a task and stay in memory; rows from elsewhere that may match them,
the visitors, stream past.  So a task needs room for one cell only, however
many visitors it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them NULL, NaN or infinite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def lengths(vectors: Column, rows: DataFrame) -> list[int]:
    """The different numbers of components in a table; vectors are compared within one length."""
    return sorted(r[0] for r in rows.where(usable(vectors)).select(F.size(vectors)).distinct().collect())


def list_matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column whose rows have equal lengths, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def packed_matrix(column: pa.Array, kind: str) -> np.ndarray:
    """An Arrow binary column whose rows have equal sizes, as a matrix of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow binary column."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.itemsize * matrix.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(matrix),
                                 [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(matrix))])


def cell_by_cell(rows: DataFrame, cells: int, run: Callable, schema: str) -> DataFrame:
    """Deal rows with the columns ``cell`` and ``visits`` to one partition per cell and run each."""
    return (rows.repartitionById(cells, F.col("cell")).sortWithinPartitions("cell", "visits")
            .mapInArrow(run, schema))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Cut batches that are sorted by cell and visits where either changes."""
    for batch in batches:
        cell = batch.column("cell").to_numpy(zero_copy_only=False)
        visits = batch.column("visits").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((np.diff(cell) != 0) | (visits[1:] != visits[:-1])) + 1
        for first, last in zip([0, *cuts], [*cuts, len(cell)]):
            if last > first:
                yield int(cell[first]), bool(visits[first]), batch.slice(first, last - first)
