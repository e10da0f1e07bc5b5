"""Ragged arrays stored as flat values plus offsets: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Tab, line feed, vertical tab, form feed, carriage return and space.
ASCII_SPACE = b"\t\n\x0b\x0c\r "


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def keep(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the values by a boolean mask and return them with updated offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def take(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the sequences at `indices`, in that order."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    new_offsets = lengths_to_offsets(lengths)
    return (
        values[
            np.repeat(starts - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
        ],
        new_offsets,
    )


def sorted_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each sequence in ascending order and deduplicate it."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[offsets] = True
    return keep(values, offsets, is_first_occurrence[:-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence independently, so that neighbouring sequences cannot affect floating-point rounding."""
    totals = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=np.float64
    )
    return totals


def to_byte_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.int32
    ), lengths_to_offsets([len(text) for text in texts])


def map_characters(char_codes: np.ndarray, func, dtype) -> np.ndarray:
    """Map `func` over the characters for the given code points, calling it once per distinct character."""
    unique_codes = np.flatnonzero(np.bincount(char_codes, minlength=1))
    lookup = np.zeros(unique_codes.max(initial=0) + 1, dtype)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes.tolist()]
    return lookup[char_codes]


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def as_lists(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def word_hashes(
    texts: pa.Array, separators: bytes = ASCII_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on runs of the ASCII `separators` and return a 64-bit hash per word, with per-text offsets."""
    data, offsets = to_byte_array(texts)
    is_word_byte = np.isin(np.arange(256), list(separators), invert=True)[data]
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = as_binary(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_sorted_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in the ascending array `sorted_values`, or `len(sorted_values)` if not found."""
    if not len(sorted_values):
        return np.zeros(queries.shape, np.int64)
    indices = np.searchsorted(sorted_values, queries)
    return np.where(
        sorted_values.take(indices, mode="clip") == queries, indices, len(sorted_values)
    )
