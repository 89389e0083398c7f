"""Term hashing, corpus-level term statistics and a per-shard BM25 inverted index."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.llm.arrays import (
    MEGABYTE,
    ROW_OVERHEAD,
    get_string_buffers,
    count_terms,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
    text_slices,
)
from starcast.llm.tasks import sum_over_texts

TERM_BITS = 18
N_TERMS = 1 << TERM_BITS
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

# A term is a run of ASCII letters, digits and non-ASCII bytes. ASCII letters are lowercased; separators map to 0.
_TERM_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Terms:
    """Hashed terms for a batch of texts. The term ids of text ``t`` are ``ids[offsets[t]:offsets[t + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Terms":
        data, offsets = get_string_buffers(texts)
        delimited = b"\0".join(
            [
                b"",
                *(data.data[start:stop] for start, stop in zip(offsets, offsets[1:])),
                b"",
            ]
        )
        data = np.frombuffer(delimited.translate(_TERM_BYTES), np.uint8)
        starts, stops = (np.flatnonzero(np.diff(data > 0)) + 1).reshape(-1, 2).T
        ids = hash_spans(data, starts, stops - starts) >> (64 - TERM_BITS)
        return cls(
            ids.astype(np.uint32),
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def topics(self) -> np.ndarray:
        """Return each text's MinHash (minimum term id). Two texts match with probability equal to their Jaccard index."""
        return reduce_segments(np.minimum, self.ids, self.offsets)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )
        return count_terms(rows, self.ids, TERM_BITS)


@dataclass(frozen=True)
class CorpusStatistics:
    """Global statistics that make scores comparable across shards. Their size is independent of the corpus."""

    idf: np.ndarray
    mean_length: float
    topic_offsets: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame) -> "CorpusStatistics":
        """Compute the statistics in a single pass. ``topic_offsets`` holds the starting byte offset of each topic."""
        totals = sum_over_texts(docs, _compute_term_statistics, 2 * N_TERMS + 2)
        doc_freqs, topic_bytes, (n_docs, n_terms) = np.split(
            totals, [N_TERMS, 2 * N_TERMS]
        )
        idf = np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
            np.float32
        )
        return cls(
            idf,
            float(max(n_terms, 1) / max(n_docs, 1)),
            lengths_to_offsets(topic_bytes),
        )


class InvertedIndex:
    """Posting lists for one shard, mapping each term to the documents that contain it and their BM25 weights."""

    def __init__(self, texts: pa.StringArray, statistics: CorpusStatistics):
        entries = [
            _compute_term_weights(texts[batch], batch.start, statistics)
            for batch in text_slices(texts, MEGABYTE)
        ]
        rows, terms, weights = map(np.concatenate, zip(*entries))
        doc_freqs = np.bincount(terms, minlength=N_TERMS)
        # Prune terms that occur in only one document, since they cannot match it to any other.
        doc_freqs[doc_freqs == 1] = 0
        shared_idx = np.flatnonzero((doc_freqs > 0).take(terms))
        rows = rows[shared_idx]
        self.terms = terms[shared_idx]
        self.weights = weights[shared_idx]
        self.n_docs = len(texts)
        self.doc_offsets = np.searchsorted(
            rows, np.arange(len(texts) + 1, dtype=rows.dtype)
        )
        term_order = (
            np.sort(self.terms.astype(np.int64) << 32 | np.arange(len(shared_idx)))
            & 0xFFFFFFFF
        )
        self.list_starts = lengths_to_offsets(doc_freqs)
        self.list_sizes = doc_freqs
        self.listed_docs, self.listed_weights = (
            rows[term_order],
            self.weights[term_order],
        )

    def query_of(self, doc_idx: int, n_terms: int) -> np.ndarray:
        """Return a document's top ``n_terms`` terms by BM25 weight, including ties."""
        span = slice(self.doc_offsets[doc_idx], self.doc_offsets[doc_idx + 1])
        terms = self.terms[span]
        return (
            terms
            if len(terms) <= n_terms
            else terms[self.weights[span] >= np.sort(self.weights[span])[-n_terms]]
        )

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Return every document's BM25 score for a query, reading only the posting lists of the query terms."""
        postings = concat_ranges(self.list_starts[terms], self.list_sizes[terms])
        return np.bincount(
            self.listed_docs[postings], self.listed_weights[postings], self.n_docs
        )


def estimate_row_bytes(texts: pa.StringArray) -> np.ndarray:
    return np.diff(get_string_buffers(texts)[1]) + ROW_OVERHEAD


def _compute_term_statistics(texts: pa.StringArray) -> np.ndarray:
    terms = Terms.of(texts)
    totals = np.bincount(terms.counts()[1], minlength=2 * N_TERMS + 2)
    np.add.at(totals, N_TERMS + terms.topics(), estimate_row_bytes(texts))
    totals[-2:] = len(texts), len(terms.ids)
    return totals


def _compute_term_weights(
    texts: pa.StringArray, row_offset: int, statistics: CorpusStatistics
) -> tuple[np.ndarray, ...]:
    terms = Terms.of(texts)
    rows, ids, tf = terms.counts()
    length_norm = SATURATION * (
        1
        - LENGTH_WEIGHT
        + LENGTH_WEIGHT * np.diff(terms.offsets) / statistics.mean_length
    )
    tf = tf.astype(np.float32)
    weights = (
        statistics.idf.take(ids)
        * tf
        * (SATURATION + 1)
        / (tf + length_norm.astype(np.float32).take(rows))
    )
    return rows + row_offset, ids, weights
