"""Array helpers for the work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
# What a row costs besides its bytes, so that a slice of empty texts is bounded too.
ROW_OVERHEAD = 256

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each unsigned 64-bit value."""
    mixed = values + np.uint64(_INCREMENT)
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all the bytes of each span of ``data``, read eight at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    counts = (lengths[long] - 1) // 8
    spans = np.repeat(long, counts)
    skipped = 8 * concat_ranges(np.ones_like(counts), counts)
    later = blocks[starts[spans] + skipped] & _LOW_BYTE_MASKS.take(
        lengths[spans] - skipped, mode="clip"
    )
    np.add.at(hashes, spans, mix64(mix64(later) + skipped.view(np.uint64)))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length - 1``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(
    values: np.ndarray, also_at: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal neighbours, which are also cut before the places ``also_at``."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    edges[also_at] = True
    offsets = np.flatnonzero(edges)
    return offsets[:-1], np.diff(offsets)


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each piece of ``values`` along the first axis. The pieces cover it, and an empty one gives 0."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    reduced[filled] = operation.reduceat(values, offsets[filled], axis=0)
    return reduced


def count_terms(
    rows: np.ndarray, terms: np.ndarray, term_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (row, term) pairs in ascending order, and how often each occurs."""
    keys = rows << term_bits
    keys |= terms
    keys.sort()
    starts, counts = runs(keys)
    distinct = keys[starts]
    return distinct >> term_bits, distinct & ((1 << term_bits) - 1), counts


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_string_array(column: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """A column of texts as one array, in which nulls are empty."""
    return pc.fill_null(whole(column), "").cast(pa.string())


def get_string_buffers(
    strings: pa.StringArray | pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, without a copy, and the offsets of the strings in them."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The pieces of ``data`` between consecutive byte offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of rows whose sizes sum to at most ``limit``. A larger row is a slice of its own."""
    offsets = lengths_to_offsets(sizes + ROW_OVERHEAD)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.StringArray, max_bytes: int) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)
