"""Suffix array search for token n-grams shared across pages."""

import numpy as np

from starcast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    runs,
)


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes whose ``depth``-token prefix occurs more than once, sorted by prefix and then position,
    and the size of each interval of suffixes sharing a prefix. The last token must be unique.

    Uses prefix doubling. A suffix is pruned as soon as its prefix is unique, since no repeat can start there.
    """
    suffixes = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while True:
        order = np.argsort(keys)
        sizes = runs(keys[order])[1]
        is_repeated = np.repeat(sizes > 1, sizes)
        suffixes = suffixes[order[is_repeated]]
        sizes = sizes[sizes > 1]
        interval_ids = lengths_to_segment_ids(sizes)
        if prefix_length >= depth:
            return np.sort(interval_ids << 32 | suffixes) & 0xFFFFFFFF, sizes
        ranks = np.full(len(tokens), -1)
        ranks[suffixes] = interval_ids
        step = min(prefix_length, depth - prefix_length)
        suffixes = np.flatnonzero((ranks[:-step] >= 0) & (ranks[step:] >= 0))
        keys = ranks[suffixes] << 32 | ranks[suffixes + step]
        prefix_length = prefix_length + step


def count_pages_per_run(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the pages containing the n-gram that starts at each token, or 1 if it would run past the page end.

    A unique negative sentinel is appended to each page, so matches never cross page boundaries. Repeats within
    a page count once.
    """
    page_ends = lengths_to_offsets(page_lengths)[1:]
    stream = np.insert(tokens, page_ends, -1 - np.arange(len(page_ends)))
    suffixes, sizes = suffix_array(stream, ngram_size)
    interval_offsets = lengths_to_offsets(sizes)
    page_run_starts = runs(
        lengths_to_segment_ids(page_lengths + 1)[suffixes], also_at=interval_offsets
    )[0]
    page_counts = np.ones(len(stream), np.int64)
    page_counts[suffixes] = np.repeat(
        np.diff(np.searchsorted(page_run_starts, interval_offsets)), sizes
    )
    return page_counts[
        concat_ranges(lengths_to_offsets(page_lengths + 1)[:-1], page_lengths)
    ]


def covering(ngram_counts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum count over the n-grams covering each token. Longer repeats are covered by their n-grams."""
    max_counts = ngram_counts.copy()
    for shift in range(1, ngram_size):
        np.maximum(max_counts[shift:], ngram_counts[:-shift], out=max_counts[shift:])
    return max_counts


def max_pages_per_token(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the maximum number of pages sharing an n-gram that covers it (at least 1)."""
    return covering(count_pages_per_run(tokens, page_lengths, ngram_size), ngram_size)
