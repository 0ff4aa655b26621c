"""Byte-aligned variable-length integer encoding with separate control and data streams.

See Lemire, Kurz and Rupp, "Stream VByte" (2018). A value takes one to four little-endian data bytes. A control byte
holds four 2-bit codes (byte length minus one), with the first value's code in the least significant bits.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)

# Lookup table from control byte to a mask of which of the 16 bytes of its four 32-bit values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as control bytes and data bytes."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    codes = (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, padded.view(np.uint8).take(
        _stored_byte_indices(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode `count` values from the output of `encode`. Raises `ValueError` if the stream lengths are inconsistent."""
    byte_indices = _stored_byte_indices(control, count)
    if len(control) != control_size(count) or len(data) != len(byte_indices):
        raise ValueError(
            f"{len(control)} control bytes and {len(data)} data bytes do not make {count} values"
        )
    values = np.zeros(4 * count, np.uint8)
    values[byte_indices] = data
    return values.view("<u4")


def control_size(count: int | np.ndarray) -> int | np.ndarray:
    return (count + 3) // 4


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
