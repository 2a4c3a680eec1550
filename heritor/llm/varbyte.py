"""Stream VByte codec (Lemire, Kurz and Rupp 2018): one to four *data* bytes per 32-bit value.

Lengths are stored separately, four per *control* byte, least significant bits first. Each row
starts a new control byte, so encoded rows can be reordered and concatenated without decoding.
"""

import numpy as np

from heritor.llm.ragged import lengths_to_offsets, concat_ranges

# Lookup tables: control byte to its four value lengths, and byte length to value bit mask.
LENGTHS_BY_CONTROL_BYTE = (
    (np.arange(256)[:, None] >> np.arange(0, 8, 2)) % 4 + 1
).astype(np.uint8)
MASKS_BY_LENGTH = np.array([(1 << 8 * length) - 1 for length in range(5)], "<u4")


def count_control_bytes(value_counts: np.ndarray) -> np.ndarray:
    """Return the number of control bytes per row, given the number of values per row."""
    return (value_counts + 3) // 4


def encode(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode rows of values, returning control bytes, data bytes and row offsets into the data."""
    values = values.astype("<u4", copy=False)
    length_codes = sum(
        (values > MASKS_BY_LENGTH[length]).view(np.uint8) for length in (1, 2, 3)
    )
    is_used_byte = (
        (MASKS_BY_LENGTH[1:] & np.uint32(0x01010101))
        .astype("<u4")
        .take(length_codes)
        .view(bool)
    )
    padded = np.insert(length_codes, np.repeat(offsets[1:], -np.diff(offsets) % 4), 0)
    control = padded[0::4] | padded[1::4] << 2 | padded[2::4] << 4 | padded[3::4] << 6
    return (
        control,
        np.compress(is_used_byte, values.view(np.uint8)),
        lengths_to_offsets(length_codes)[offsets] + offsets,
    )


def decode(
    control: np.ndarray, data: np.ndarray, value_counts: np.ndarray
) -> np.ndarray:
    """Decode consecutive rows into a flat array, given the number of values per row."""
    n_padding = -value_counts % 4
    padding_indices = concat_ranges(
        lengths_to_offsets(value_counts + n_padding)[1:] - n_padding, n_padding
    )
    lengths = np.delete(
        LENGTHS_BY_CONTROL_BYTE.take(control, axis=0).ravel(), padding_indices
    )
    uint32_windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=(1,))
    return uint32_windows.take(lengths_to_offsets(lengths)[:-1]) & MASKS_BY_LENGTH.take(
        lengths
    )
