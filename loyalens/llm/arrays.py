"""NumPy and Arrow helpers for the batches of text that tasks work on."""

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Kernels hold some tens of bytes per byte of text, so they take a batch in slices of about this size.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would otherwise idle at its peak."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim_heap := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim_heap(ctypes.c_size_t(0))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes begins, and then where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each pair of start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first does."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end and not copied, and the offsets of the strings in them."""
    _, offsets, data = texts.buffers()
    width = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offsets, width)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8_bytes``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def add_prefix(texts: pa.Array, prefix: str) -> pa.Array:
    return pc.binary_replace_slice(texts, 0, 0, prefix)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows with about ``slice_bytes`` of text. A longer text is never cut."""
    firsts = np.flatnonzero(
        run_start_mask(to_utf8_bytes(texts)[1][:-1] // slice_bytes)
    ).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch[rows] for rows in iter_slices(batch["text"], slice_bytes))
    release_memory()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64 bits in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Those of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Words are the longest runs of bytes that are not among the ASCII ``separators``."""
        data, bounds = to_utf8_bytes(add_prefix(texts, chr(separators[0])))
        text = data.tobytes() + separators[:1]
        in_word = np.frombuffer(
            text.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        letters = np.frombuffer(text.translate(None, separators), np.uint8)
        return cls(
            to_string_array(letters, sizes_to_offsets(edges[1::2] - edges[::2])),
            np.searchsorted(edges[::2], bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        coded = self.values.cast(pa.binary()).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64).take(
            coded.indices.to_numpy()
        )


def hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """A rolling polynomial hash of each run of words, the same wherever in whichever batch the run stands."""
    powers = np.cumprod(np.full(len(word_hashes), _BASE, np.uint64))
    inverse_powers = np.cumprod(np.full(len(word_hashes), _INVERSE_BASE, np.uint64))
    sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * powers, out=sums[1:])
    return splitmix64((sums[starts + lengths] - sums[starts]) * inverse_powers[starts])
