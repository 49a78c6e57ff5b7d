"""Helpers for processing Arrow batches in chunks, so task memory does not grow with batch size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**18


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to at most ``limit``. An oversized row gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop_at_limit = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, "right"
        )
        stop = max(start + 1, int(stop_at_limit))
        yield slice(start, stop)
        start = stop


def decode_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[str]]]:
    """Decode UTF-8 ``texts`` in chunks of ``CHUNK_BYTES``, replacing invalid bytes with U+FFFD."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES):
        yield row_slice, [
            raw.decode(errors="replace") for raw in texts[row_slice].to_pylist()
        ]


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
