"""The arrays that the models compute on inside a task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from wattcurve.operators.features import MODEL_INPUTS

# Groups of fewer rows than this would leave most of a byte's 256 patterns empty.
_MIN_ROWS_FOR_BYTE_PATTERNS = 256
_REUSED_BYTES = 30 * 2**20


def reuse_freed_memory() -> None:
    """Have this process keep the memory of short-lived arrays, and not fault it in anew for each.

    glibc gives freed memory back unless it has seen a larger block freed, of up to 32 MB; see
    ``M_MMAP_THRESHOLD`` in mallopt(3). The block is never touched, so it costs nothing.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def as_vector(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return rows[column].to_numpy(zero_copy_only=False)


def as_matrix(
    rows: pa.Table | pa.RecordBatch, columns: Sequence[str] = MODEL_INPUTS
) -> np.ndarray:
    """The columns side by side, one matrix row per table row."""
    return np.column_stack([as_vector(rows, column) for column in columns]).astype(
        np.float64
    )


def to_bins(inputs: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """For each input (one matrix row each), how many of its at most 255 edges lie below a value."""
    return np.array(list(map(np.searchsorted, edges, inputs.T)), np.uint8)


def pad_to_whole_bytes(matrix: np.ndarray) -> np.ndarray:
    """The matrix with columns of zeros added, up to a multiple of eight."""
    padded = np.zeros((len(matrix), -(-matrix.shape[1] // 8) * 8), matrix.dtype)
    padded[:, : matrix.shape[1]] = matrix
    return padded


@cache
def _pattern_to_bit_matrix(width: int) -> np.ndarray:
    """Turns a count and a sum per pattern of this many bits into a count and a sum per bit."""
    return np.kron(np.arange(2**width) >> np.arange(width)[:, None] & 1, np.eye(2))


def pack_bit_patterns(marks: np.ndarray) -> np.ndarray:
    """Each row of 8 or 16 marks as the bits of one number, unless it is one already."""
    if marks.ndim == 1:
        return marks
    return np.packbits(marks, bitorder="little").view(f"<u{marks.shape[1] // 8}")


def pack_counts_and_weights(weights: np.ndarray) -> np.ndarray:
    """The weights as complex numbers, which count a row and sum its weight in a single step."""
    return weights if np.iscomplexobj(weights) else 1 + 1j * weights


def tally(
    marks: np.ndarray, columns: int, weights: np.ndarray, groups: np.ndarray, count: int
) -> np.ndarray:
    """Per group and each of the first ``columns``: its marked rows, and their summed weights.

    Several columns are tallied in one go, by the pattern of their marks: eight, or five in small
    groups. ``marks`` has up to 16 columns; see :func:`in_whole_bytes`. Callers that need them again
    may pass the marks :func:`as_patterns` and the weights :func:`with_counts`.
    """
    width = 8 if len(marks) >= _MIN_ROWS_FOR_BYTE_PATTERNS * count else 5
    patterns = pack_bit_patterns(marks)
    both = pack_counts_and_weights(weights)
    first_cell = groups.astype(np.min_scalar_type(count << width)) << width
    shifts = range(0, columns, width)
    sums = np.empty((len(shifts), 2 * width, count))
    for shift, found in zip(shifts, sums):
        cells = np.zeros(count << width, complex)
        np.add.at(
            cells,
            (first_cell + (patterns >> shift & 2**width - 1)).astype(np.intp),
            both,
        )
        np.matmul(
            _pattern_to_bit_matrix(width),
            cells.view(float).reshape(count, -1).T,
            out=found,
        )
    return sums.reshape(-1, 2, count)[:columns].transpose(1, 2, 0)


def split_gain(left: np.ndarray, whole: np.ndarray, min_leaf_rows: int) -> np.ndarray:
    """The squared error that splits remove, from pairs of row counts and sums."""
    right_rows = whole[0] - left[0]
    surplus = left[1] - left[0] * (whole[1] / np.maximum(whole[0], 1))
    gain = surplus**2 * whole[0] / np.maximum(left[0] * right_rows, 1)
    return np.where(np.minimum(left[0], right_rows) >= min_leaf_rows, gain, 0.0)
