"""NumPy helpers for ragged arrays, stored as flat values plus row offsets."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to unsigned 64-bit hashes using the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_row(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_binary(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array in which each value holds the raw bytes of one row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(arrow_type, len(offsets) - 1, buffers)


def from_binary(
    array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of an Arrow string or binary array with no nulls."""
    array = array.cast(pa.large_binary())
    _, byte_offsets, data_buffer = array.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int64)[array.offset :][
        : len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
