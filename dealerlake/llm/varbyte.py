"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Follows the layout in Lemire, Kurz and Rupp, "Stream VByte" (2018). Each integer takes one to four
little-endian data bytes. Each control byte stores ``length - 1`` for four integers, two bits each,
lowest bits first. Decoding is branchless, using lookup tables indexed by control byte.
"""

import numpy as np

# For each control byte, the lengths of its four integers and which of their 16 bytes are stored.
_BYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_BYTE_MASKS = (np.arange(4) < _BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = np.zeros(4 * control_size(len(values)), dtype=np.uint8)
    for bits in (8, 16, 24):
        length_codes[: len(values)] += values >= 1 << bits
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, values.view(np.uint8).take(
        _stored_byte_indices(control, len(values))
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` integers from the control and data bytes produced by ``encode``."""
    decoded_bytes = np.zeros(4 * count, dtype=np.uint8)
    decoded_bytes[_stored_byte_indices(control, count)] = data
    return decoded_bytes.view("<u4")


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])
