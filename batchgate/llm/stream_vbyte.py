"""Stream VByte: encode unsigned 32-bit integers in one to four bytes each, storing their lengths separately.

Each control byte holds the lengths of four values, so a decoder can locate every value with a lookup table
without reading the data bytes (Lemire, Kurz and Rupp, Information Processing Letters 2018).
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
# For each control byte, a mask of the stored bytes among the sixteen little-endian bytes of its four values.
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    codes = np.zeros(count_control_bytes(len(values)) * 4, np.uint8)
    for n_bytes in (1, 2, 3):
        codes[: len(values)] += values >= 1 << 8 * n_bytes
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return control, values.view(np.uint8)[_stored_byte_mask(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values from the control and data bytes produced by ``encode``."""
    values = np.zeros(count, "<u4")
    values.view(np.uint8)[_stored_byte_mask(control, count)] = data
    return values


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` values."""
    return (count + 3) // 4


def _stored_byte_mask(control: np.ndarray, count: int) -> np.ndarray:
    return _BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count]
