"""Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batch: pa.RecordBatch, column: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about ``size`` bytes of text in ``column`` together, or one row that has more.

    This bounds the memory of what is computed for all characters at once.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths + 64)  # a row takes memory without text, too
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + size, side="right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of one value of ``key`` (a number) at a time, from batches sorted by it."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rest.slice(start, end - start)
        rest = rest.slice(cuts[-1]) if len(cuts) else rest
    if rest is not None and rest.num_rows:
        yield rest


def joined(values: pa.BinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    """For each list of positions, the values there as one; null for null."""
    taken = values.take(lists.flatten())
    # The bytes taken lie one after the other, so the results only need their ends among them.
    starts = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int32)
    ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)))
    buffers = [None, pa.array(starts[ends]).buffers()[1], taken.buffers()[2] or pa.py_buffer(b"")]
    return pc.if_else(lists.is_valid(), pa.Array.from_buffers(pa.binary(), len(lists), buffers), None)
