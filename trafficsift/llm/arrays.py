"""Array helpers for the work inside tasks.

Lists of lists are kept flat, as values and *bounds*: list ``i`` is
``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The words of some texts, as positions in their ``vocabulary``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts, none of them null, at ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().cast(pa.binary())
    filled = pc.binary_length(words).to_numpy() > 0
    ends = sizes_to_offsets(split.value_lengths().to_numpy())
    encoded = words.filter(filled).dictionary_encode()
    bounds = ends - np.searchsorted(np.flatnonzero(~filled), ends)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def iter_chunks(values: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of whole strings, about ``n_bytes`` each, to bound working memory."""
    starts = sizes_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // n_bytes)) + 1
    for start, end in pairwise([0, *cuts, len(values)]):
        yield values[start:end]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, and their bounds."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_strings(values: pa.BinaryArray) -> np.ndarray:
    """A 64-bit hash of each string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit numbers that looks random: the last step of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(
    tokens: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every ``n`` consecutive tokens within a list, and the bounds of those hashes."""
    hashes = tokens
    for step in range(1, n):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 29)) * GOLDEN_RATIO_64 + tokens[step:]
    counts = np.maximum(np.diff(bounds) - n + 1, 0)
    return mix64(hashes[concat_ranges(bounds[:-1], counts)]), sizes_to_offsets(counts)


def distinct_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each list sorted and without repeats."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    first = changes(values)
    first[bounds[bounds < len(values)]] = True
    return values[first], sizes_to_offsets(first)[bounds]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of lists of these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one."""
    sums = np.add.reduceat(np.append(values, 0), bounds)[:-1]
    return np.where(np.diff(bounds) > 0, sums, 0)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its size, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Where a value is the first, or differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """The lists as an Arrow column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
