"""NumPy helpers for ragged arrays: many short lists stored as one flat array of values plus offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each list's start offset in the flat array, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[runs(values)[0]]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def gather(
    values: np.ndarray, indices: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Gather ``values`` at a matrix of indices, returning 0 where an index is outside its row's ``[low, high)``."""
    in_bounds = (indices >= low[:, None]) & (indices < high[:, None])
    return values.take(indices, mode="clip") * in_bounds


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.list_value_length(lists), 0).to_numpy()


def pack_integers(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack lists of unsigned integers at the smallest byte width that fits all values, to reduce shuffle size."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return to_binary_array(value_bytes.ravel(), lengths_to_offsets(lengths) * width)


def unpack_integers(packed: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Unpack lists into a flat array. They may come from different ``pack_integers`` calls."""
    data, offsets = get_bytes_and_offsets(packed)
    widths = np.repeat(np.diff(offsets) // np.maximum(lengths, 1), lengths)
    return read_integers(data, lengths_to_offsets(widths)[:-1], widths)


def read_integers(
    data: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Read a little-endian integer at each start offset, using the given byte width capped at eight."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([256**width - 1 for width in range(9)], np.uint64)
    return strided_view[starts] & masks.take(widths, mode="clip")


class SortedHashIndex:
    """A sorted index of distinct 64-bit hashes, with a directory of their leading bits to speed up lookups."""

    def __init__(self, keys: np.ndarray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], ~np.uint64(0))
        self._places = np.append(order, -1)
        prefix_bits = len(keys).bit_length() + 2
        self._shift = 64 - prefix_bits
        self._directory = np.searchsorted(
            self._keys, np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        )

    def find(self, probes: np.ndarray) -> np.ndarray:
        """Return each probe's index in the original key array, or -1 if it is not found."""
        positions = self._directory[(probes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._keys[positions] < probes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < probes[pending]]
        positions[self._keys[positions] != probes] = -1
        return self._places[positions]
