"""Elias-Fano coding: n ascending integers up to u in about 2 + log2(u / n) bits each, with random access.

The values' low bits are packed contiguously. Each high part is encoded in unary, as a set bit at position
high + index of a bit vector. Finding the index-th set bit (select) starts from the sampled position of every 256th one
(Vigna, "Quasi-succinct indices", 2013).
"""

from struct import calcsize, pack, unpack_from

import numpy as np

ONES_PER_SAMPLE = 256

_HEADER = "<IIB"
# The bit vector has fewer than 3 bits per value, so positions in it fit in 32 bits.
_MAX_VALUES = 2**30


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if len(values) > _MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(f"Expected at most {_MAX_VALUES} values in ascending order")
    low_width = (
        max((int(values[-1]) // len(values)).bit_length() - 1, 0) if len(values) else 0
    )
    low = np.empty((len(values), low_width), np.uint8)
    for bit in range(low_width):
        low[:, bit] = values >> bit & 1
    one_positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
    high = np.zeros(one_positions[-1] + 1 if len(values) else 0, np.uint8)
    high[one_positions] = 1
    samples = np.append(one_positions[::ONES_PER_SAMPLE], len(high)).astype("<u4")
    packed_parts = (
        np.packbits(part, bitorder="little").tobytes() for part in (high, low)
    )
    return b"".join(
        [
            pack(_HEADER, len(values), len(high), low_width),
            samples.tobytes(),
            *packed_parts,
        ]
    )


class EliasFano:
    """A zero-copy view of an Elias-Fano encoded sequence."""

    def __init__(self, code: bytes):
        self._count, num_high_bits, self._width = unpack_from(_HEADER, code)
        self._samples = np.frombuffer(
            code, "<u4", -(-self._count // ONES_PER_SAMPLE) + 1, calcsize(_HEADER)
        )
        payload = np.frombuffer(code, np.uint8)[
            calcsize(_HEADER) + self._samples.nbytes :
        ]
        self._high, self._low = np.split(payload, [-(-num_high_bits // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values from `start` to `stop` (exclusive), reading only the bits between the enclosing samples."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(
                f"There are no values {start} to {stop} among {self._count}"
            )
        sample_idx, offset = divmod(start, ONES_PER_SAMPLE)
        first_bit = int(self._samples[sample_idx])
        end_bit = int(self._samples[-(-stop // ONES_PER_SAMPLE)])
        one_positions = (
            first_bit
            + np.flatnonzero(_unpack_bits(self._high, first_bit, end_bit))[
                offset : offset + stop - start
            ]
        )
        high = (one_positions - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        return high << self._width | low @ (
            1 << np.arange(self._width, dtype=np.uint64)
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
