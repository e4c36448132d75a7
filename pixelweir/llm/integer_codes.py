"""Compact, vectorized encodings for numeric arrays."""

from functools import cached_property

import numpy as np

_HEADER_DTYPE = np.dtype(
    [("length", "<i8"), ("width", "<i8"), ("n_upper_bytes", "<i8")]
)
_N_CODES = 256
# Small enough for a batch's intermediate arrays to fit in the CPU cache.
VALUE_BATCH_SIZE = 1 << 14


class EliasFano:
    """Elias-Fano encoding of n sorted integers below u, in about 2 + log2(u / n) bits each (Elias, 1974; Fano, 1971).

    The lower bits of each value are bit-packed. The upper bits are unary-coded: a 1 for each value and a 0 for each
    increment of the upper part. The buffer is read without copying, so it can be a memory-mapped file.
    """

    def __init__(self, buffer):
        self._length, self._width, n_upper_bytes = np.frombuffer(
            buffer, _HEADER_DTYPE, 1
        )[0].tolist()
        data = np.frombuffer(buffer, np.uint8, offset=_HEADER_DTYPE.itemsize)
        self._upper = data[:n_upper_bytes]
        lower = data[n_upper_bytes:]
        # Overlapping 8-byte windows, one per byte offset. Each covers the lower bits of any value starting in that byte.
        self._lower = np.ndarray(len(lower) - 7, "<i8", lower, strides=1)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype("<i8")
        max_value = int(values[-1]) if len(values) else 0
        width = min(56, max(0, (max_value // max(len(values), 1)).bit_length() - 1))
        unary = np.zeros(len(values) + (max_value >> width) + 2, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        upper = np.packbits(unary)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        header = np.array((len(values), width, len(upper)), _HEADER_DTYPE)
        return b"".join(
            [
                header.tobytes(),
                upper,
                np.packbits(low_bits, bitorder="little"),
                bytes(8),
            ]
        )

    def __len__(self) -> int:
        return self._length

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.take(indices) - indices) << self._width | self._low(indices)

    def successors(
        self, targets: np.ndarray, within: tuple[np.ndarray, np.ndarray] | None = None
    ) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if there is none.

        ``within`` gives inclusive lower and upper bounds on each result, which narrows the binary search.
        """
        high_bits = np.minimum(targets >> self._width, len(self._run_starts) - 2)
        indices, ends = self._run_starts.take(high_bits), self._run_starts[1:].take(
            high_bits
        )
        if within is not None:
            indices, ends = (
                np.minimum(np.maximum(bound, within[0]), within[1])
                for bound in (indices, ends)
            )
        active = np.flatnonzero(indices < ends)
        starts, low_bits = indices.take(active), targets.take(active) & (
            (1 << self._width) - 1
        )
        sizes = ends.take(active) - starts
        while len(active):
            half = sizes >> 1
            is_below = self._low(starts + half) < low_bits
            starts += (half + 1) * is_below
            sizes = (sizes - is_below) >> 1
            indices[active] = starts
            remaining = np.flatnonzero(sizes > 0)
            active, starts, sizes, low_bits = (
                values.take(remaining) for values in (active, starts, sizes, low_bits)
            )
        return indices

    def _low(self, indices: np.ndarray) -> np.ndarray | int:
        if not self._width:
            return 0
        bit_offsets = indices * self._width
        return self._lower[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    # Queries arrive in batches of hundreds of thousands, so one scan of the unary bits is faster than a select index.
    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._upper).view(bool))

    @cached_property
    def _run_starts(self) -> np.ndarray:
        """The start index of each upper part, i.e. the number of values with a smaller upper part."""
        zeros = np.flatnonzero(np.unpackbits(~self._upper).view(bool))
        return np.append(0, zeros - np.arange(len(zeros)))


class QuantisedArray:
    """An array quantized to one byte per value, using 256 equal-width bins that decode to their weighted means."""

    def __init__(self, buffer):
        self._means = np.frombuffer(buffer, "<f4", _N_CODES)
        self._codes = np.frombuffer(buffer, np.uint8, offset=self._means.nbytes)

    @staticmethod
    def encode(values: np.ndarray, weights: np.ndarray) -> bytes:
        min_value, value_range = (
            (values.min(), np.ptp(values)) if len(values) else (0, 0)
        )
        codes = np.rint(
            (values - min_value) * ((_N_CODES - 1) / (value_range or 1))
        ).astype(np.uint8)
        means = np.bincount(codes, values * weights, _N_CODES) / np.maximum(
            np.bincount(codes, weights, _N_CODES), 1
        )
        return means.astype("<f4").tobytes() + codes.tobytes()

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self._means.take(self._codes.take(indices))


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as varints (7 bits per byte) and return the bytes and each value's encoded length."""
    batches = np.split(
        values.astype("<u4", copy=False),
        range(VALUE_BATCH_SIZE, len(values), VALUE_BATCH_SIZE),
    )
    encoded, sizes = zip(*map(_encode_varint_batch, batches))
    return np.concatenate(encoded), np.concatenate(sizes)


def _encode_varint_batch(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = 1 + sum((values >= 1 << shift).view(np.uint8) for shift in (7, 14, 21, 28))
    words = values.astype("<u8" if sizes.max(initial=1) > 4 else "<u4")
    # Shift each byte's top bit and all higher bits left by one to make room for the continuation bit.
    for bit in (7, 15, 23, 31):
        words += words >> bit << bit
    continuation_bits = (
        np.left_shift(1, 8 * (sizes - 1), dtype=words.dtype) - 1
    ) & 0x80808080
    return (words | continuation_bits).view(np.uint8).compress(
        (continuation_bits << 1 | 1).view(bool)
    ), sizes


def decode_varints(data: bytes) -> np.ndarray:
    encoded = np.frombuffer(data, np.uint8)
    offsets = np.flatnonzero(np.append(True, encoded < 128))
    encoded = np.append(encoded, np.zeros(3, np.uint8))
    values = np.empty(len(offsets) - 1, np.uint32)
    for batch_start in range(0, len(values), VALUE_BATCH_SIZE):
        starts = offsets[:-1][batch_start : batch_start + VALUE_BATCH_SIZE]
        # Read four bytes at each value's offset, then mask out any bytes past the end of the value.
        words = np.ndarray(
            starts[-1] - starts[0] + 1, "<u4", encoded, starts[0], 1
        ).take(starts - starts[0])
        stop_bits = ~words & 0x80808080
        words &= (stop_bits ^ (stop_bits - 1)) & 0x7F7F7F7F
        words -= (words & 0x7F007F00) >> 1
        words = words & 0x3FFF | words >> 16 << 14
        five_byte_indices = np.flatnonzero(stop_bits == 0)
        words[five_byte_indices] |= (
            encoded[starts[five_byte_indices] + 4].astype(np.uint32) << 28
        )
        values[batch_start : batch_start + VALUE_BATCH_SIZE] = words
    return values
