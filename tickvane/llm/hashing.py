"""Hashes of many short byte strings at once, for use inside tasks."""

import numpy as np

_LEADING_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of unsigned 64-bit numbers in which each bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_uint64_prefixes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Each of these stretches of ``data`` as one number. Only the first eight bytes of a stretch count."""
    from_each_offset = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return (
        from_each_offset[np.clip(starts, 0, len(data))]
        & _LEADING_BYTE_MASKS[np.clip(sizes, 0, 8)]
    )
