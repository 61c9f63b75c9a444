"""Array idioms shared by the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive parts starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every element of consecutive parts, the number of its part."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The members of half-open ranges, as (number of the range, member)."""
    bounds = sizes_to_offsets(ends - starts)
    owners = offsets_to_segment_ids(bounds)
    return owners, np.arange(bounds[-1]) + (starts - bounds[:-1])[owners]


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs over which all the given arrays keep their value."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(changes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to ``limit`` at most, or of one element."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    owners: np.ndarray, values: pa.Array | np.ndarray, count: int
) -> pa.ListArray:
    """``count`` lists of the values, whose owners must be in ascending order."""
    bounds = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, not copied, and the bounds of each string among them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(data: np.ndarray) -> np.ndarray:
    """The code points that UTF-8 bytes spell."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def dictionary_encode_strings(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings among consecutive parts of UTF-8 bytes, and which one each part is."""
    parts = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()
