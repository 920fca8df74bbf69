"""Stream VByte encoding of 32-bit integers, based on Lemire, Kurz and Rupp (2018).

Each integer takes one to four little-endian data bytes. Lengths are stored separately in control
bytes, each with four 2-bit fields, least significant first. This allows vectorized decoding: a
lookup table maps each control byte to a mask of which of its group's sixteen bytes were written.
"""

import numpy as np

GROUP_SIZE = 4

_VALUE_DTYPE = np.dtype("<u4")
_SHIFTS = 2 * np.arange(GROUP_SIZE, dtype=np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_BYTE_MASKS = (np.arange(_VALUE_DTYPE.itemsize) < _LENGTHS[:, :, None]).reshape(256, -1)

# Number of data bytes for each control byte value.
DATA_BYTES = _LENGTHS.sum(axis=1).astype(np.uint8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control and data bytes. The input length must be a multiple of four."""
    values = np.ascontiguousarray(values, _VALUE_DTYPE)
    extra_bytes = sum((values >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[i::GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS)
    )
    return control, np.compress(
        _BYTE_MASKS.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four integers per control byte."""
    byte_positions = np.flatnonzero(_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data):
        raise ValueError(
            f"the control bytes ask for {len(byte_positions)} data bytes, not {len(data)}"
        )
    values = np.zeros(GROUP_SIZE * len(control), _VALUE_DTYPE)
    values.view(np.uint8)[byte_positions] = data
    return values
