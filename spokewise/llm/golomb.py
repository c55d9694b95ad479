"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Each delta between consecutive values is split into a fixed-width remainder and a unary quotient.
For n values uniformly distributed over a range r, this takes about log2(r / n) + 1.5 bits each. All
remainders are written before all quotients, so that coding of both sections can be vectorized.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode ascending integers in the range 0 to 2**63 - 1. Duplicates are allowed."""
    deltas = np.diff(sorted_values, prepend=0)
    count = len(sorted_values)
    width = max(int(deltas.sum()) // max(count, 1), 1).bit_length() - 1
    delta_bits = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(count, 64)
    unary_lengths = (deltas >> width) + 1
    unary = np.zeros(unary_lengths.sum(), np.uint8)
    unary[np.cumsum(unary_lengths) - 1] = 1
    bits = np.concatenate([delta_bits[:, 64 - width :].ravel(), unary])
    return _HEADER.pack(count, width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    padded = np.zeros((count, 64), np.uint8)
    padded[:, 64 - width :] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
