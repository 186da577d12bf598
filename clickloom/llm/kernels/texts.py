"""Blocks of texts stored as contiguous byte arrays, with word tokenization and hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from clickloom.llm.kernels.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
)

# Bytes of text that a task processes at once. Its working arrays are tens of times larger.
BLOCK_BYTES = 1 << 20

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
LETTERS_AND_DIGITS = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))
ALL_BUT_WHITESPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# Bit masks that keep the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Maximum word length for vectorized hashing (8 bytes per step). Longer words are hashed one by one.
_LONG_WORD_BYTES = 64


class Texts(NamedTuple):
    """A block of texts in one byte array. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
            : len(column) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def code_points(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.offsets[rows]
        n_continuations = continuations.searchsorted(
            positions
        ) - continuations.searchsorted(starts)
        return positions - starts - n_continuations


class Words(NamedTuple):
    """A tokenized block: word spans in its lower-cased bytes, and the word count of each text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, word_bytes: bytes = LETTERS_AND_DIGITS) -> "Words":
        lowered = texts.data.tobytes().lower()
        in_word = np.frombuffer(b"\0" + lowered.translate(word_bytes) + b"\0", bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        counts = np.diff(starts.searchsorted(texts.offsets))
        return cls(np.frombuffer(lowered, np.uint8), starts, ends - starts, counts)

    def to_arrow(self) -> pa.BinaryArray:
        bounds = np.column_stack([self.starts, self.starts + self.lengths]).ravel()
        words_and_separators = Texts(
            self.data, np.append(bounds, len(self.data))
        ).to_arrow()
        return words_and_separators.take(np.arange(0, len(bounds), 2))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded, little-endian uint64."""
        return (
            sliding_values(self.data, "<u8")[self.starts]
            & BYTE_MASKS[np.minimum(self.lengths, 8)]
        )

    def hashes(self) -> np.ndarray:
        hashes = mix64(mix64(self.heads()) + self.lengths.view(np.uint64))
        windows = sliding_values(self.data, "<u8")
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for index in pending:
            word = self.data[self.starts[index] :][: self.lengths[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word)
        return hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, and the shingle count of each text.

        A text with fewer than ``width`` words has one shingle, or none if it has no words.
        """
        starts = lengths_to_offsets(self.counts + width)
        padded_hashes = np.zeros(starts[-1] + width, np.uint64)
        padded_hashes[concat_ranges(starts[:-1], self.counts)] = self.hashes()
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            hashes *= GOLDEN
            hashes += padded_hashes[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        return mix64(hashes[concat_ranges(starts[:-1], counts)]), counts


def sliding_values(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches on row boundaries into blocks with about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        for chunk in chunk_by_size(Texts.of(batch["text"]).lengths, block_bytes):
            yield batch[chunk], Texts.of(batch["text"][chunk])
        # Otherwise Arrow's pool retains its peak memory for the worker's lifetime, on top of numpy's.
        pa.default_memory_pool().release_unused()
