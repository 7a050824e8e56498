"""The bridge between Arrow batches and the few numpy routines that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import foldwise

# Tasks carry the functions they call, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(foldwise)

RowFunction = Callable[[np.ndarray], np.ndarray]


def as_vector(columns: Sequence[str | Column]) -> Column:
    """Pack numeric or boolean columns into an array of doubles."""
    return F.array(
        *((F.col(c) if isinstance(c, str) else c).cast("double") for c in columns)
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Turn equally long arrays into the rows of a matrix; nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Join consecutive batches until they have ``n_rows`` rows; the last may have fewer."""
    waiting = []
    for batch in filter(len, batches):
        waiting.append(batch)
        if sum(map(len, waiting)) >= n_rows:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting = []
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def map_matrix(function: RowFunction, vectors: Column) -> Column:
    """Apply a row-wise function from matrix to matrix to a column of arrays, one batch at a time."""
    return map_matrix_with_setup(lambda: function, vectors)


def map_matrix_with_setup(
    prepare: Callable[[], RowFunction], vectors: Column
) -> Column:
    """Like ``map_matrix``, for a function that each task first builds, such as from lookup tables."""

    @F.arrow_udf("array<double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or prepare()
            yield from_matrix(function(to_matrix(batch)))

    return apply(vectors)
