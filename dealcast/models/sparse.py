"""Sparse representation of encoded rows, so cost scales with the number of nonzero features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    concat,
    lit,
    struct,
    transform,
    when,
)

from dealcast.models.arrays import register_pickle_by_value

ENTRIES_TYPE = "array<struct<position:bigint,value:double>>"

# Every row has a constant 1 at this position; its weight is the model's intercept.
INTERCEPT_POSITION = -1


def sparse_entry(position: Column | int, value: Column | float = 1.0) -> Column:
    """Build the struct for one feature, as an element of an ``ENTRIES_TYPE`` array."""
    return struct(
        lit(position).cast("long").alias("position"), lit(value).alias("value")
    )


def nonzero_entries(values: Sequence[Column]) -> Column:
    """Build an ``ENTRIES_TYPE`` array of the nonzero ``values``, using their indices as positions.

    Spark generates code for ``array_remove``, but would interpret a ``filter`` and all its input.
    """
    sentinel = sparse_entry(0, 0.0)
    entries = [
        when(value != 0, sparse_entry(i, value)).otherwise(sentinel)
        for i, value in enumerate(values)
    ]
    return array_remove(F.array(sentinel, *entries), sentinel)


def indicator_entries(positions: Column | str) -> Column:
    """Build an ``ENTRIES_TYPE`` array of one-hot entries at ``positions``, skipping nulls."""
    return transform(array_compact(positions), lambda position: sparse_entry(position))


def common_entries() -> Column:
    """Return a row's intercept and feature entries, excluding the highest-cardinality category."""
    return concat(
        F.array(sparse_entry(INTERCEPT_POSITION)),
        "amounts",
        indicator_entries("indicators"),
    )


def common_lists() -> tuple[Column, Column]:
    """Return a compact ``common_entries``: all ``positions``, and ``values`` for amounts only."""
    intercept = F.array(lit(INTERCEPT_POSITION).cast("long"))
    positions = concat(intercept, "amounts.position", "indicators")
    return positions.alias("positions"), col("amounts.value").alias("values")


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.ListArray) -> "SparseRows":
        """Build a matrix from ``ENTRIES_TYPE`` arrays, using positions as column indices."""
        positions, values = (field.to_numpy() for field in entries.flatten().flatten())
        rows = np.repeat(np.arange(len(entries)), entries.value_lengths().fill_null(0))
        return cls(len(entries), rows, positions, values)

    @classmethod
    def of_lists(cls, positions: pa.ListArray, amounts: pa.ListArray) -> "SparseRows":
        """Build a matrix from ``common_lists``. Amounts follow the intercept; other values are 1."""
        sizes, amount_counts = (
            array.value_lengths().to_numpy() for array in (positions, amounts)
        )
        rows = np.repeat(np.arange(len(sizes)), sizes)
        offsets = np.cumsum(sizes - amount_counts) - (sizes - amount_counts) + 1
        values = np.ones(len(rows))
        values[np.repeat(offsets, amount_counts) + np.arange(amount_counts.sum())] = (
            amounts.flatten()
        )
        return cls(len(sizes), rows, positions.flatten().to_numpy(), values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums ``X.T @ row_weights``."""
        return np.bincount(self.columns, self.values * row_weights[self.rows])

    def select(self, row_mask: np.ndarray) -> "SparseRows":
        """Filter rows by a boolean mask."""
        entry_mask = row_mask[self.rows]
        new_indices = np.cumsum(row_mask) - 1
        rows = new_indices[self.rows[entry_mask]]
        return SparseRows(
            int(row_mask.sum()), rows, self.columns[entry_mask], self.values[entry_mask]
        )

    def reordered(self, order: np.ndarray) -> "SparseRows":
        """Permute the rows by the indices in ``order``."""
        sizes = np.bincount(self.rows, minlength=self.count)
        ends = np.cumsum(sizes)[order]
        sizes = sizes[order]
        entry_indices = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
            len(self.rows)
        )
        rows = np.repeat(np.arange(self.count), sizes)
        return SparseRows(
            self.count, rows, self.columns[entry_indices], self.values[entry_indices]
        )

    def batch(
        self, start: int, stop: int, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active columns of a row range and a dense matrix of those rows and columns."""
        entry_slice = slice(*np.searchsorted(self.rows, [start, stop]))
        active_cols, col_indices = np.unique(
            self.columns[entry_slice], return_inverse=True
        )
        matrix = np.zeros((min(stop, self.count) - start, len(active_cols)), dtype)
        matrix[self.rows[entry_slice] - start, col_indices] = self.values[entry_slice]
        return active_cols, matrix

    def spelled_out(self, sorted_cols: np.ndarray) -> np.ndarray:
        """Return the given sorted columns as a dense array of shape ``(columns, rows)``."""
        dense = np.zeros((len(sorted_cols), self.count))
        mask = np.isin(self.columns, sorted_cols)
        dense[np.searchsorted(sorted_cols, self.columns[mask]), self.rows[mask]] = (
            self.values[mask]
        )
        return dense


register_pickle_by_value(__name__)
