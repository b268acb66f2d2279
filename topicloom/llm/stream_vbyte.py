"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode integers in one to four bytes each.

Each control byte stores ``length - 1`` for four values, two bits each, starting at the low bits.
The little-endian data bytes are stored separately from the control bytes, so decoding is
branchless: each control byte indexes into 256-row lookup tables.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 4

_LENGTHS = ((np.arange(256)[:, None] >> 2 * np.arange(GROUP_SIZE) & 3) + 1).astype(
    np.uint8
)
_GROUP_BYTES = _LENGTHS.sum(axis=1, dtype=np.int64)
_STARTS = (_LENGTHS.cumsum(axis=1) - _LENGTHS).astype(np.int64)
_MASKS = (256 ** _LENGTHS.astype(np.int64) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as control and data bytes. The count must be a multiple of four."""
    groups = np.ascontiguousarray(values, "<u4").reshape(-1, GROUP_SIZE)
    codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    byte_mask = _USED_BYTES.take(control, axis=0)
    return control, groups.view(np.uint8).ravel().take(np.flatnonzero(byte_mask))


def group_offsets(control: np.ndarray) -> np.ndarray:
    """Return each group's start offset in the data bytes, followed by the total length."""
    return np.concatenate([[0], _GROUP_BYTES.take(control).cumsum()])


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the values encoded by :func:`pack`."""
    offsets = group_offsets(control)
    if offsets[-1] != len(data):
        raise ValueError("the control bytes do not fit the data bytes")
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    words = np.ndarray(len(data), "<u4", padded, strides=(1,))
    starts = _STARTS.take(control, axis=0)
    starts += offsets[:-1, None]
    return (words.take(starts) & _MASKS.take(control, axis=0)).ravel()
