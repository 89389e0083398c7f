"""Tests that token IDs, decoded text and token counts match the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starcast.llm import bpe, queries
from starcast.llm.token_counts import count_tokens, find_single_token_words
from starcast.llm.vocabulary import load_vocabulary, tokenizer_file
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_test_df, read_rows

TEXT_FRAGMENTS = [
    *"ab st'''  \n\t.,1٣²Σİßé́ 　\x85\x1c\xa0😀中\0",
    "'re",
    "'ll",
    "'S",
    "a" * 120,
    "</w>",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return tokenizer_file(request.param)


def run_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    ids = [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return ids, tokenizer.decode_batch(ids, skip_special_tokens=False)


def test_matches_reference_on_random_unicode_text(path):
    rng = random.Random(1)
    code_point_ranges = [
        range(0x500),
        range(0x2000, 0x2100),
        range(0xD800),
        range(0xE000, 0x32000),
    ]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(5000)
    ]
    texts += [
        "".join(chr(rng.choice(rng.choice(code_point_ranges))) for _ in range(6))
        for _ in range(3000)
    ]
    texts += [
        f"A{chr(code_point)}"
        for code_points in code_point_ranges[:2]
        for code_point in code_points
    ]
    vocabulary = load_vocabulary(path)
    ids = vocabulary.encode(pa.array(texts))
    assert (
        ids.to_pylist(),
        vocabulary.decode(ids).to_pylist(),
    ) == run_reference_tokenizer(path, texts)


def test_handles_edge_case_and_duplicate_rows(spark, path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "it's")]
    (doc_ids, texts), docs_df = zip(*rows), documents(spark, rows)
    ids, decoded = run_reference_tokenizer(path, texts)
    assert_same_rows(bpe.round_trip(docs_df, path), zip(doc_ids, ids, decoded))
    assert_same_rows(bpe.decode(bpe.encode(docs_df, path), path), zip(doc_ids, decoded))
    counts_df = count_tokens(docs_df.withColumnRenamed("key", "n_tokens"), path)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"), zip(doc_ids, map(len, ids))
    )


def test_byte_level_round_trip_is_lossless():
    vocabulary = load_vocabulary(tokenizer_file(queries.BYTE_TOKENIZER))
    texts = pa.array(EDGE_CASE_TEXTS[1:] + TEXT_FRAGMENTS)
    assert vocabulary.decode(vocabulary.encode(texts)) == texts


def test_decode_skips_null_and_unknown_ids_and_replaces_truncated_utf8(spark):
    path = tokenizer_file(queries.BYTE_TOKENIZER)
    [[emoji_prefix_id, _], [letter_id]], _ = run_reference_tokenizer(path, ["😀", "a"])
    rows = [
        (1, None),
        (2, [None, letter_id, -1, 10**6]),
        (3, [emoji_prefix_id, letter_id]),
    ]
    decoded_df = bpe.decode(
        create_test_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32())), path
    )
    assert_same_rows(decoded_df, [(1, ""), (2, "a"), (3, "�a")])


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    path = tokenizer_file(queries.WORD_TOKENIZER)
    assert (
        to_tuples(bpe.decode(bpe.encode(empty_df, path), path))
        == to_tuples(count_tokens(empty_df, path))
        == []
    )


def test_unreachable_vocabulary_entry_is_not_a_single_token(spark, tmp_path):
    """The "b c" merge has the highest priority, after which no merge rule can produce "abc"."""
    config = json.loads(Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "vocab": byte_vocab | {"bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    assert find_single_token_words(load_vocabulary(str(path))).to_pylist()[256:] == [
        b"bc",
        b"ab",
    ]
    assert count_tokens(documents(spark, [(1, "abc")]), str(path)).first().n_tokens == 2


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_queries_match_reference_on_sample_corpus(spark, sample_tables):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*read_rows(sample_tables, "documents", "doc_id", "text"))
    rows = list(
        zip(
            doc_ids,
            texts,
            *run_reference_tokenizer(tokenizer_file(queries.WORD_TOKENIZER), texts),
        )
    )
    counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids, _ in rows
    ]
    digests = [
        (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for doc_id, _, ids, text in rows
    ]
    assert_same_rows(queries.count_document_tokens(spark, sample_tables), counts)
    assert_same_rows(queries.encode_and_decode(spark, sample_tables), digests)
