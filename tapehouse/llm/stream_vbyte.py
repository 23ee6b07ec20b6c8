"""Byte-aligned variable-length encoding of 32-bit integers, with separate control and data streams.

A value takes one to four little-endian data bytes. Each control byte holds the lengths of four values, two bits each,
least significant bits first, so decoding is a table lookup and a gather (Lemire et al., "Stream VByte", 2018).
"""

import numpy as np

_LENGTHS = (((np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3) + 1).astype(np.uint8)
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype("<u4")
_USED_BYTES = _MASKS.view(np.uint8) > 0


def count_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed to encode ``n_values`` values."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode ``values`` and return the control bytes and the data bytes."""
    padded = np.zeros(4 * count_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    codes = (
        (padded > 0xFF).view(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    ).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = padded.view(np.uint8).compress(_USED_BYTES.take(control, axis=0).ravel())
    return control.tobytes(), data[: len(data) - len(padded) + len(values)].tobytes()


def decode(control: bytes, data: bytes, n_values: int) -> np.ndarray:
    """Decode the output of ``encode``. Raises ``ValueError`` if the control and data bytes are inconsistent."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(codes, axis=0).ravel()[:n_values]
    ends = np.cumsum(lengths, dtype=np.int64)
    if len(lengths) != n_values or ends[-1:].sum() != len(data):
        raise ValueError("The control bytes do not match the data bytes.")
    uint32_at_offset = np.ndarray(
        len(data), "<u4", data + bytes(3), strides=(1,)
    ).copy()
    return (
        uint32_at_offset[ends - lengths] & _MASKS.take(codes, axis=0).ravel()[:n_values]
    )
