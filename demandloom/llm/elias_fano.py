"""Elias-Fano encoding of sorted integers, using about 2 + log2(mean gap) bits per value, with select support."""

import struct
from dataclasses import dataclass

import numpy as np

# The select index stores the 32-bit position of every Nth set bit, which costs an eighth of a bit per value.
SAMPLE_STEP = 256
# Header fields: value count, minimum value, upper bit vector size in bytes, and low bits per value.
_HEADER_FORMAT = "<IqIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of 64-bit integers, encoded relative to the first value.

    The lowest ``low_bits`` bits of each value are packed in ``lower``. The high bits of value ``i``, plus ``i``, give
    the position of the ``i``-th set bit in ``upper``, which is found by a short scan from the nearest of ``samples``.
    """

    count: int
    base: int
    low_bits: int
    samples: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode between 1 and 2**30 sorted values."""
        if not 0 < len(values) <= 2**30 or (values[1:] < values[:-1]).any():
            raise ValueError("expected 1 to 2**30 values in ascending order")
        offsets = values.astype(np.uint64) - values[:1].astype(np.uint64)
        low_bits = max(0, (int(offsets[-1]) // len(values)).bit_length() - 1)
        positions = (offsets >> low_bits).astype(np.int64) + np.arange(len(values))
        upper = np.zeros(positions[-1] + 1, bool)
        upper[positions] = True
        offset_bytes = offsets.astype("<u8").view(np.uint8).reshape(-1, 8)
        lower = np.unpackbits(offset_bytes, axis=1, count=low_bits, bitorder="little")
        samples = positions[::SAMPLE_STEP].astype("<u4")
        return cls(
            len(values),
            int(values[0]),
            low_bits,
            samples,
            _pack_bits(upper),
            _pack_bits(lower),
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode only the values in the index range ``[start, stop)``."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(
                f"no positions {start} to {stop} among {self.count} values"
            )
        sample, skip = divmod(start, SAMPLE_STEP)
        next_sample = -(-stop // SAMPLE_STEP)
        start_bit = int(self.samples[sample])
        stop_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.upper)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bit_range(self.upper, start_bit, stop_bit))[
                skip : skip + stop - start
            ]
        )
        high_parts = (positions - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bit_range(
            self.lower, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        low_parts = bits @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64))
        return (high_parts << self.low_bits | low_parts).astype(np.int64) + self.base

    def to_bytes(self) -> bytes:
        """Serialize to little-endian bytes."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.base, len(self.upper), self.low_bits
        )
        return (
            header
            + self.samples.tobytes()
            + self.upper.tobytes()
            + self.lower.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of :meth:`to_bytes`."""
        count, base, upper_bytes, low_bits = struct.unpack_from(_HEADER_FORMAT, data)
        samples = np.frombuffer(data, "<u4", -(-count // SAMPLE_STEP), _HEADER_BYTES)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + samples.nbytes)
        return cls(
            count, base, low_bits, samples, payload[:upper_bytes], payload[upper_bytes:]
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack_bit_range(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 : start % 8 + stop - start
    ]
