"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cauris.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROW_OVERHEAD = 64


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about `target_size` bytes or list elements of `column`.

    Memory usage then depends on `target_size` and the largest row, not on Spark's batch size.
    Unused Arrow memory is released to the OS after each chunk, as workers are reused across tasks.
    """
    for batch in filter(len, batches):
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_sizes = (
            length_fn(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
        )
        split_indices = np.flatnonzero(np.diff(np.cumsum(row_sizes) // target_size)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a `ListArray` by splitting `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
