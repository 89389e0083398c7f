"""Byte-pair encoding (BPE) merges over contiguous rank arrays."""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from starcast.llm.arrays import lengths_to_offsets

SHORT_WORD_BYTES = 96
# The lookup returns -1 for an unknown pair. Cast to unsigned, this is greater than every rank.
NO_MERGE = np.iinfo(np.uint32).max
_REMOVED = -1


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order: each pair of token ids (left id in the high 32 bits) and its merged id."""

    pairs: pd.Index
    results: np.ndarray

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word's byte-level token ids and return the resulting ids with their offsets.

        Short words with the same token count are batched as rows of a token array and a pair-rank array. Each step
        merges every row's lowest-ranked pair (the leftmost on ties) and recomputes the two adjacent ranks. The rows
        are then batched with the words that are one token shorter.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        merged = np.full(len(symbols), _REMOVED, np.int32)
        counts = np.zeros(len(lengths), np.int64)
        for word in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            ids = self._merge_long(symbols[starts[word] : offsets[word + 1]].tolist())
            merged[starts[word] : starts[word] + len(ids)], counts[word] = ids, len(ids)

        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = symbols[starts[new_words, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            words, tokens, ranks = map(
                np.concatenate,
                ((words, new_words), (tokens, new_tokens), (ranks, new_ranks)),
            )

            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), positions]
            done = min_ranks == NO_MERGE
            (
                merged[starts[words[done], None] + np.arange(width)],
                counts[words[done]],
            ) = (tokens[done], width)
            if width > 1:
                active = np.flatnonzero(~done)
                words = words[active]
                tokens, ranks = self._delete_boundary(
                    tokens.take(active, 0), ranks.take(active, 0), positions[active]
                )
        return merged[merged != _REMOVED], lengths_to_offsets(counts)

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the token at each row's position with the next one. A pair's rank is stored at its left token."""
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        keep_mask = np.ones(tokens.size, bool)
        keep_mask[rows * (width + 1) + positions + 1] = False
        tokens = tokens.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        merged_indices = rows * width + positions
        tokens[merged_indices], ranks[merged_indices] = (
            self.results[ranks[merged_indices]],
            NO_MERGE,
        )
        stale_indices = np.concatenate(
            [merged_indices[positions > 0] - 1, merged_indices[positions < width - 1]]
        )
        ranks[stale_indices] = self._ranks(
            tokens[stale_indices], tokens[stale_indices + 1]
        )
        return tokens.reshape(-1, width), ranks.reshape(-1, width)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Apply the merges to a long word using a heap, since scanning is quadratic in word length."""
        n_tokens = len(tokens)
        pair_ranks = self._rank_of
        heap = []
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))

        def get_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and next_pos[pos] < n_tokens and tokens[pos] != _REMOVED
            return (
                pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if has_pair
                else None
            )

        def push_pair(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank * n_tokens + pos)

        for pos in range(n_tokens):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), n_tokens)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.results[rank]), _REMOVED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token != _REMOVED]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
