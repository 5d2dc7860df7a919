"""NumPy helpers shared by the operators' tasks."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column, which must not contain nulls."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def build_list_array(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def sum_rows(group_ids: np.ndarray, rows: np.ndarray, group_count: int) -> np.ndarray:
    """Sum rows by group: row ``i`` of the result is the sum of the input rows with group id ``i``."""
    return np.stack(
        [np.bincount(group_ids, column, group_count) for column in rows.T],
        axis=1,
        dtype=rows.dtype,
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping the input to avoid overflow."""
    return 1 / (1 + np.exp(-np.clip(values, -60, 60)))


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self.parameters = parameters
        self.moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self.steps = 0

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        """Apply one update to every parameter, using ``rate`` as the learning rate."""
        self.steps += 1
        rate *= (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for param, gradient, (mean, mean_square) in zip(
            self.parameters, gradients, self.moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.001 * (gradient * gradient - mean_square)
            param -= rate * mean / (np.sqrt(mean_square) + 1e-8)
