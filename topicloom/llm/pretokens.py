"""Pre-tokenization and cached encoding for byte-level tokenizers with the GPT-2 split pattern."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.texts import TextPieces, Texts, byte_class

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# The dtype used to pack token ids into binary columns.
ID_TYPE = np.dtype("<u4")

# UTF-8 leading bytes of characters that cannot be whitespace.
NON_WHITESPACE_BYTES = byte_class(rb"[!-~\xc3-\xe0\xe4-\xf4]")
_LETTERS = byte_class(rb"[A-Za-z]")
_DIGITS_AND_PUNCTUATION = byte_class(rb"[!-@\[-`{-~]")
_CACHE_BYTES = 32 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def split_at_pretoken_boundaries(texts: Texts) -> TextPieces:
    """Split texts into pieces that ``SPLIT_PATTERN`` matches the same way alone as in context.

    A match always ends before a space or line feed that directly precedes a non-whitespace
    character, after such a line feed, and between an ASCII letter and an ASCII digit or punctuation.
    """
    data = np.frombuffer(texts.data, np.uint8)
    non_whitespace = texts.mask(NON_WHITESPACE_BYTES)
    precedes_word = np.append(non_whitespace[1:], False)[: len(data)]
    precedes_word[texts.offsets[texts.offsets > 0] - 1] = False
    is_line_end = precedes_word & (data == ord("\n"))
    is_start = is_line_end | precedes_word & (data == ord(" "))
    is_start[1:] |= (
        is_line_end[:-1]
        | texts.mask(_LETTERS)[:-1] & texts.mask(_DIGITS_AND_PUNCTUATION)[1:]
    )
    return texts.cut(is_start)


class CachedEncoder:
    """Encodes texts as packed token ids, passing only cache misses to ``encode_pieces``.

    When the cache exceeds its size limit, it evicts the newest entries, since the pieces seen
    first tend to be the most frequent.
    """

    def __init__(self, encode_pieces: Callable[[Texts], Texts]):
        self._encode_pieces = encode_pieces
        self._known = self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: Texts) -> Texts:
        while self._known.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._known) // 2
            self._known, self._ids = self._known[:half], self._ids[:half]
        pieces = split_at_pretoken_boundaries(texts)
        n_cached = len(self._known)
        # Dictionary indices follow order of first appearance, so cached pieces keep their indices.
        dict_array = pc.dictionary_encode(
            pa.concat_arrays([self._known, pieces.values.to_arrow()])
        )
        new_ids = self._encode_pieces(
            Texts.of(dict_array.dictionary[n_cached:])
        ).to_arrow()
        self._known, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        encoded = Texts.of(self._ids.take(dict_array.indices[n_cached:]))
        return Texts(encoded.data, encoded.offsets[pieces.offsets])


def group_ids_by_piece(
    ids: np.ndarray, token_starts: np.ndarray, pieces: Texts
) -> Texts:
    """Pack token ids into one binary value per piece, using each token's starting byte offset."""
    token_offsets = np.searchsorted(token_starts, pieces.offsets)
    return Texts(ids.astype(ID_TYPE).tobytes(), token_offsets * ID_TYPE.itemsize)
