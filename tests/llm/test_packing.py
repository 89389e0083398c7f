"""Tests that sequence packing preserves every document, fills sequences and groups related documents."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.bm25 import CorpusStatistics, InvertedIndex
from starcast.llm.packing import (
    SEQUENCE_BITS,
    PackingSettings,
    pack,
    pad_sequences,
    assemble_sequences,
)
from starcast.llm.vocabulary import tokenizer_file
from starcast.scratch import materialize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_rows


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.BYTE_TOKENIZER)


def assert_packed(manifest_df, rows, window=1024):
    """Validate packed pieces against the reference tokenizer's IDs and return the length of each sequence."""
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for (doc_id, _), encoding in zip(rows, encodings)
    }
    pieces = manifest_df.collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids[piece.doc_id]),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == sequence_lengths[piece.sequence_id] <= window - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    return sequence_lengths


def test_index_scores_match_bm25_formula(spark):
    texts = [
        "Cat dog, dog bird",
        "cat CAT fish",
        "dog",
        "",
        "bird cat and other words here",
    ]
    unindexed_texts = ["cat", "cat fish"]
    index = InvertedIndex(
        pa.array(texts),
        CorpusStatistics.of(documents(spark, enumerate(texts + unindexed_texts))),
    )
    corpus = [text.lower().replace(",", "").split() for text in texts + unindexed_texts]

    def bm25_score(term, words):
        doc_freq = sum(term in doc for doc in corpus)
        tf = words.count(term)
        length_norm = 1.2 * (
            0.25 + 0.75 * len(words) * len(corpus) / sum(map(len, corpus))
        )
        return (
            math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
            * tf
            * 2.2
            / (tf + length_norm)
        )

    expected = [
        sum(bm25_score(term, words) for term in set(corpus[0]))
        for words in corpus[: len(texts)]
    ]
    assert index.scores(index.query_of(0, 32)).tolist() == pytest.approx(
        expected, rel=1e-5
    )


def test_groups_documents_into_sequences_by_topic(spark, path):
    """Each document has ten tokens and topics are interleaved, so only retrieval can fill a window with one topic."""
    topics = ["apple", "river", "music", "stone"]
    rows = [(i, " the" * 6 + f" {topics[i % 4]}" * 3) for i in range(40)]
    sequences = assemble_sequences(
        pack(documents(spark, rows), path, PackingSettings(window=50))
    ).collect()
    assert [
        (len({doc_id % 4 for doc_id in row.doc_ids}), len(row.ids)) for row in sequences
    ] == [(1, 200)] * 8


@pytest.mark.parametrize(
    ("n_words", "last_length", "last_padded"), [(9, 3, 8), (10, 4, 4)]
)
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, path, n_words, last_length, last_padded
):
    settings = PackingSettings(window=8, end_id=7)
    pieces_df = pack(
        documents(spark, [(1, None), (2, " the" * n_words)]), path, settings
    )
    full, last = (
        pad_sequences(assemble_sequences(pieces_df), settings)
        .orderBy("sequence_id")
        .collect()
    )
    assert (full.doc_ids, full.offsets, full.length, len(full.ids)) == (
        [1, 2],
        [0, 1],
        8,
        32,
    )
    token_ids = Tokenizer.from_file(path).encode(" the" * (last_length - 1)).ids
    assert last.length == last_length
    assert np.frombuffer(last.ids, "<u4").tolist() == token_ids + [7] * (
        last_padded - len(token_ids)
    )


def test_handles_edge_case_rows_and_topic_skew_across_shards(spark, path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *[prose(0)] * 300, *map(prose, range(200))]),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    settings = PackingSettings(window=128, shard_bytes=40_000)
    pieces_df = pack(docs_df, path, settings)
    sequence_lengths = assert_packed(
        queries.piece_manifest(pieces_df), rows, window=128
    )
    short_sequence_shards = [
        seq_id >> SEQUENCE_BITS
        for seq_id, length in sequence_lengths.items()
        if length < 128
    ]
    shard_docs = defaultdict(set)
    for doc_id, seq_id in to_tuples(pieces_df.select("doc_id", "sequence_id")):
        shard_docs[seq_id >> SEQUENCE_BITS].add(doc_id)
    assert (
        len(short_sequence_shards) == len(set(short_sequence_shards))
        and max(map(len, shard_docs.values())) < 100
    )
    repacked_df = pack(materialize(docs_df.coalesce(1)), path, settings)
    assert (
        repacked_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert_same_rows(repacked_df, pieces_df)


def test_preserves_duplicate_rows_and_handles_empty_input(spark, path):
    pieces_df = pack(documents(spark, [(1, None), (1, None)]), path)
    assert_same_rows(
        pieces_df, [(1, 0, 1, 1, 0, offset, bytes(4)) for offset in (0, 1)]
    )
    assert to_tuples(pack(documents(spark, []), path)) == []


def test_heavily_duplicated_rows_do_not_skew_shards(spark, path):
    rows = [
        *enumerate(map(prose, range(1000))),
        *[(7, prose(7))] * 1000,
        *[(None, None)] * 1000,
    ]
    pieces_df = pack(documents(spark, rows), path, PackingSettings(shard_bytes=50_000))
    first_pieces = to_tuples(
        pieces_df.filter("start = 0").select("doc_id", "sequence_id")
    )
    assert Counter(doc_id for doc_id, _ in first_pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert (
        max(Counter(seq_id >> SEQUENCE_BITS for _, seq_id in first_pieces).values())
        < 300
    )


def test_sample_corpus_needs_minimal_padding(spark, sample_tables):
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    sequence_lengths = assert_packed(queries.pack_documents(spark, sample_tables), rows)
    assert sequence_lengths.total() > 0.998 * 1024 * len(sequence_lengths)
