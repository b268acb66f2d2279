"""Batches of texts in one contiguous buffer, with vectorized word and line splitting."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from topicloom.runtime.batches import lengths_to_offsets


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table for :meth:`Texts.mask` that flags each byte matching ``pattern``."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @classmethod
    def joining(cls, values: Sequence[bytes]) -> Texts:
        return cls(
            b"".join(values),
            lengths_to_offsets(np.fromiter(map(len, values), np.int64)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def mask(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.data.translate(lookup_table), np.bool_)

    def cut(self, is_start: np.ndarray) -> TextPieces:
        """Split the texts before each byte flagged in ``is_start``, preserving all bytes."""
        is_boundary = np.append(is_start, True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return TextPieces(
            Texts(self.data, bounds), np.searchsorted(bounds, self.offsets)
        )

    def words(self) -> TextPieces:
        """Split each text into words, lowercasing ASCII letters."""
        in_word = self.mask(WORD_BYTES)
        continues = np.zeros(len(in_word) + 1, np.bool_)
        continues[1:-1] = in_word[1:] & in_word[:-1]
        continues[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:])
        separators = bytes(value for value in range(256) if not WORD_BYTES[value])
        word_data = self.data.translate(bytes(range(256)).lower(), separators)
        words = Texts(word_data, lengths_to_offsets(ends + 1 - starts))
        return TextPieces(words, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class TextPieces:
    """Texts split into ordered pieces. Text ``i`` spans pieces ``offsets[i]:offsets[i + 1]``."""

    values: Texts
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the pieces and return ``(indices, dictionary)``."""
        encoded = self.values.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
