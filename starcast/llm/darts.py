"""Word shingles as weighted sets, and their DartMinHash signatures (Christiani, 2020)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    get_string_buffers,
    hash_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    reduce_segments,
    runs,
)

_COORDINATE_BITS, _HEIGHT_BITS = 16, 16


@dataclass(frozen=True)
class WeightedSets:
    """Set ``s`` holds the distinct hashed ``elements[offsets[s]:offsets[s + 1]]`` and their positive ``weights``."""

    offsets: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def regions(self) -> "WeightedSets":
        """Split each element's weight into regions of height 1. The last region may be shorter.

        A region's hash depends only on its element and its level, so two sets share the regions below both weights.
        """
        n_levels = np.ceil(self.weights).astype(np.int64)
        element_indices = lengths_to_segment_ids(n_levels)
        level = concat_ranges(np.zeros_like(n_levels), n_levels)
        heights = np.minimum(self.weights[element_indices] - level, 1)
        return WeightedSets(
            lengths_to_offsets(n_levels)[self.offsets],
            self.elements[element_indices] + level.view(np.uint64),
            heights,
        )


def shingle_counts(texts: pa.StringArray, n_words: int) -> WeightedSets:
    """Return each text's shingles of ``n_words`` lower-cased words, weighted by occurrence count.

    Texts are tokenized on whitespace. A shorter or empty text yields a single shingle of all its words.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    data, byte_offsets = get_string_buffers(tokens.flatten())
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n_words))
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_spans(
        data, byte_offsets[:-1], np.diff(byte_offsets)
    )

    shingles = word_hashes[: len(word_hashes) - n_words + 1].copy()
    for position in range(1, n_words):
        shingles = mix64(shingles)
        shingles ^= word_hashes[position : position + len(shingles)]
    segments = [
        np.sort(shingles[start : stop - n_words + 1])
        for start, stop in zip(padded_offsets, padded_offsets[1:])
    ]
    sorted_shingles = np.concatenate(segments)
    segment_offsets = lengths_to_offsets(np.diff(padded_offsets) - n_words + 1)
    starts, counts = runs(sorted_shingles, also_at=segment_offsets)
    return WeightedSets(
        np.searchsorted(starts, segment_offsets), sorted_shingles[starts], counts
    )


def compute_minhash_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return a signature of ``n_hashes`` bytes per non-empty set, hashing the earliest dart of each coordinate.

    Darts are sampled from a Poisson process seeded by each region's hash, and have a time, a height and a coordinate.
    A dart hits a set if it lies below the set's weight. Two sets share a coordinate's earliest dart with probability
    equal to their weighted Jaccard similarity. Sampling stops once every coordinate has a hit, so the cost per set is
    its region count plus about ``n_hashes * log(n_hashes)``, rather than their product.
    """
    regions = sets.regions()
    n_sets = len(sets.offsets) - 1
    set_ids = lengths_to_segment_ids(np.diff(regions.offsets))
    states = mix64(regions.elements)
    times = _exponential_wait_times(states)
    height_thresholds = regions.weights * (1 << _HEIGHT_BITS)
    min_times = np.full((n_sets, n_hashes), np.inf)
    step = n_hashes / reduce_segments(np.add, sets.weights, sets.offsets)
    time_limit = step * np.log(n_hashes)
    unfinished = np.ones(n_sets, bool)
    while unfinished.any():
        time_limit += step * unfinished
        active = np.flatnonzero(
            times <= np.repeat(time_limit, np.diff(regions.offsets))
        )
        set_id = set_ids[active]
        state = states[active]
        time = times[active]
        while len(active):
            bits = state.view(np.int64)
            coordinate = (
                bits & (1 << _COORDINATE_BITS) - 1
            ) * n_hashes >> _COORDINATE_BITS
            hits = (
                bits >> _COORDINATE_BITS & (1 << _HEIGHT_BITS) - 1
            ) < height_thresholds[active]
            np.minimum.at(
                min_times.ravel(),
                set_id * n_hashes + coordinate,
                np.where(hits, time, np.inf),
            )
            states[active] = state = mix64(state)
            times[active] = time = time + _exponential_wait_times(state)
            remaining = np.flatnonzero(time <= time_limit[set_id])
            active = active[remaining]
            set_id = set_id[remaining]
            state = state[remaining]
            time = time[remaining]
        unfinished = np.isinf(min_times).any(axis=1)
    # Round to float32 so that signatures match across machines whose logarithms differ in the last digit.
    return mix64(min_times.astype(np.float32).view(np.uint32).astype(np.uint64)).astype(
        np.uint8
    )


def _exponential_wait_times(states: np.ndarray) -> np.ndarray:
    """Derive exponentially distributed wait times from the upper 32 bits of each state."""
    return -np.log(((states >> 32).view(np.int64) + 0.5) * 2.0**-32)
