"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starcast.llm.arrays import reduce_segments
from starcast.llm.bpe import SLICE_BYTES
from starcast.llm.tasks import make_text_udf
from starcast.llm.vocabulary import Vocabulary, load_vocabulary


def find_single_token_words(vocabulary: Vocabulary) -> pa.BinaryArray:
    """Return the vocabulary entries that encode to exactly one token.

    Some entries may be unreachable through the merge rules, so each one is encoded once to check.
    """
    lengths = pc.list_value_length(vocabulary.encode_pretokens(vocabulary.words))
    return vocabulary.words.filter(pc.equal(lengths, 1))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of token ids ``bpe.encode`` produces for the full text (0 if null or empty).

    All rows and other columns are preserved, and an existing ``n_tokens`` column is replaced. Does not shuffle.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    count_func = partial(
        _count_text_tokens, vocabulary, find_single_token_words(vocabulary)
    )
    return docs.withColumn(
        "n_tokens",
        make_text_udf(docs.sparkSession, count_func, "long", SLICE_BYTES)("text"),
    )


def _count_text_tokens(
    vocabulary: Vocabulary, whole_tokens: pa.BinaryArray, texts: pa.StringArray
) -> pa.Array:
    pretokens = vocabulary.splitter.split(texts)
    unmatched = np.flatnonzero(pc.invert(pc.is_in(pretokens.distinct, whole_tokens)))
    counts = np.ones(len(pretokens.distinct), np.int64)
    counts[unmatched] = pc.list_value_length(
        vocabulary.encode_pretokens(pretokens.distinct.take(unmatched))
    ).to_numpy()
    return pa.array(
        reduce_segments(np.add, counts[pretokens.places], pretokens.offsets)
    )
