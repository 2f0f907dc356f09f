"""NumPy helpers for code that runs on executors."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def as_matrix(lists: pa.ListArray) -> np.ndarray:
    """View equal-length lists as the rows of a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to lists of doubles."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(np.float64).ravel())


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_loss(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the negative log-likelihood of each row."""
    return np.logaddexp(0, margins) - labels * margins


register_pickle_by_value(__name__)
