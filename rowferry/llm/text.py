"""Vectorised extraction of words and other spans from a batch of texts."""

import unicodedata
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rowferry.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, ragged_indices

OTHER, SPACE, NUMBER, MARK, LETTER = range(5)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def _classify_char(character: str) -> int:
    if character.isspace() and not "\x1c" <= character <= "\x1f":
        return SPACE
    return {"L": LETTER, "M": MARK, "N": NUMBER}.get(
        unicodedata.category(character)[0], OTHER
    )


_ASCII_CLASSES = bytes(_classify_char(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


class Texts:
    """A batch of texts in one contiguous byte buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, column: pa.Array):
        self.column = column.cast(pa.large_binary())
        _, offsets, data_buffer = self.column.buffers()
        offsets = np.frombuffer(
            offsets, np.int64, len(column) + 1, 8 * self.column.offset
        )
        self.bounds = offsets - offsets[0]
        size = int(self.bounds[-1])
        self._padded = bytearray(
            memoryview(data_buffer)[offsets[0] : offsets[-1]]
        ) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8, size)
        # Sliding view of the eight bytes starting at each offset, as a little-endian uint64.
        self.octets = np.ndarray(size, "<u8", self._padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.column)

    def decoded(self) -> pa.Array:
        """Decode the texts as UTF-8, replacing invalid bytes with U+FFFD."""
        try:
            return self.column.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in self.column.to_pylist()]
            )

    def lower(self) -> Self:
        return type(self)(pc.utf8_lower(self.decoded()))

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self._padded.translate(table), np.uint8, len(self.data))

    def classes(self) -> np.ndarray:
        """Return each byte's character class, from `OTHER` to `LETTER`. Requires valid UTF-8."""
        classes = self.translate(_ASCII_CLASSES)
        char_starts = np.flatnonzero(self.data >= 0xC0)
        widths = 2 + (self.data[char_starts] >= 0xE0) + (self.data[char_starts] >= 0xF0)
        codes, uniques = pd.factorize(
            self.octets[char_starts] & _LOW_BYTE_MASKS[widths]
        )
        characters = (
            packed.to_bytes(4, "little").rstrip(b"\0").decode()
            for packed in uniques.tolist()
        )
        char_classes = np.fromiter(
            map(_classify_char, characters), np.uint8, len(uniques)
        )[codes]
        char_idx, byte_idx = ragged_indices(widths)
        classes[char_starts[char_idx] + byte_idx] = char_classes[char_idx]
        return classes

    def is_blank(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)

    def words(self) -> "Spans":
        """Return the spans of words, delimited by ASCII whitespace."""
        return self.runs(~self.is_blank())

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes where `mask` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        inclusive_ends = np.flatnonzero(mask > continues_run[1:])
        return Spans(self, starts, inclusive_ends + 1)


class Spans:
    """Sorted, non-empty byte ranges of `Texts`. The spans of text i start at index `bounds[i]`."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """Index of the text containing each span."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-span `values` for each text."""
        return np.bincount(self.owner, values, len(self.texts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        octets = self.texts.octets
        lengths = self.ends - self.starts
        hashes = mix64(octets[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.astype(np.uint64) * GOLDEN_GAMMA
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) // 8
        span_idx, block_idx = ragged_indices(n_extra_blocks)
        span_idx = long_spans[span_idx]
        offsets = 8 * (block_idx + 1)
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
        block_hashes = mix64(
            (octets[self.starts[span_idx] + offsets] & mask)
            + offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
        return hashes

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the spans at `indices`."""
        starts = self.starts[indices]
        lengths = self.ends[indices] - self.starts[indices]
        span_idx, byte_idx = ragged_indices(lengths)
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(lengths), self.texts.data[starts[span_idx] + byte_idx]),
        )
        return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])

    def cut(self, max_length: int) -> Self:
        """Split the spans into chunks of at most `max_length` bytes."""
        n_chunks = -((self.starts - self.ends) // max_length)
        if n_chunks.max(initial=1) == 1:
            return self
        span_idx, chunk_idx = ragged_indices(n_chunks)
        starts = self.starts[span_idx] + chunk_idx * max_length
        return type(self)(
            self.texts, starts, np.minimum(starts + max_length, self.ends[span_idx])
        )
