"""Compressed binary encoding of sorted keys and small integer values, to reduce shuffle size."""

import numpy as np
import pyarrow as pa

_KEY_BITS = 63


def pack(keys: np.ndarray, values: np.ndarray, field_bits: int = _KEY_BITS) -> bytes:
    """Compress sorted, non-negative keys made up of bit fields, along with their signed values.

    The highest field that differs from the previous key is delta-encoded, and lower fields are
    stored unchanged. Values are zigzag-encoded. Each byte plane is then compressed with zstd.
    """
    previous = np.insert(keys[:-1], 0, 0)
    changed_bits = keys ^ previous
    for shift in range(field_bits, _KEY_BITS, field_bits):
        previous = np.where(changed_bits >> shift, previous >> shift << shift, previous)
    encoded = np.stack((keys - previous, values << 1 ^ values >> 63), axis=1)
    planes = np.ascontiguousarray(encoded.astype("<i8", copy=False).view(np.uint8).T)
    plane_mask = planes.any(axis=1)
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes[plane_mask])
    return b"".join(
        [np.packbits(plane_mask).tobytes(), len(keys).to_bytes(4, "little"), *frames]
    )


def unpack(
    payload: bytes, field_bits: int = _KEY_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a payload produced by `pack` into its keys and values."""
    plane_mask = np.unpackbits(np.frombuffer(payload[:2], np.uint8)).astype(bool)
    count = int.from_bytes(payload[2:6], "little")
    planes = np.frombuffer(
        pa.decompress(payload[6:], count * int(plane_mask.sum()), "zstd"), np.uint8
    )
    encoded = np.zeros((count, 16), np.uint8)
    encoded[:, plane_mask] = planes.reshape(-1, count).T
    deltas, values = encoded.view("<i8").T

    keys = np.zeros(count, np.int64)
    for shift in range(0, int(deltas.max()).bit_length(), field_bits):
        field = deltas >> shift & (2**field_bits - 1)
        sums = np.cumsum(field)
        is_reset = deltas >> shift != field
        keys |= sums - np.maximum.accumulate((sums - field) * is_reset) << shift
    return keys, values >> 1 ^ -(values & 1)
