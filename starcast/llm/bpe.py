"""Byte-pair encoding (BPE) and decoding of documents, matching the output of the ``tokenizers`` library.

No tokens are added and there is no truncation or padding. Special tokens in the text map to their special ids. No
step shuffles. Every input row, including duplicates, produces one output row, and other input columns are dropped.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import MEGABYTE, bounded_slices
from starcast.llm.tasks import map_batches, map_texts
from starcast.llm.vocabulary import Vocabulary, load_vocabulary

# Larger slices contain more duplicate pre-tokens, which reduces BPE merge work, but they use more memory.
SLICE_BYTES = 4 * MEGABYTE
SLICE_IDS = 1 << 20


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text. Null or empty text yields an empty array."""
    encode_fn = partial(_encode, load_vocabulary(tokenizer_path))
    return map_texts(
        docs.select("doc_id", "text"), encode_fn, "ids array<int>", SLICE_BYTES
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` text of each row's ``ids``, including special tokens.

    If the tokenizer file defines no decoder, the raw token strings are joined with spaces. Null and unknown ids
    are skipped, and a null array decodes to an empty string.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.list_value_length(batch["ids"]).to_numpy(), SLICE_IDS
            ):
                decoded = broadcast_vocab.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    token_ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.array()).alias("ids")
    )
    return map_batches(token_ids_df, decode_batches, "doc_id long, decoded string")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and ``decoded`` (the text as a model sees it)."""
    round_trip_fn = partial(_round_trip, load_vocabulary(tokenizer_path))
    return map_texts(
        docs.select("doc_id", "text"),
        round_trip_fn,
        "ids array<int>, decoded string",
        SLICE_BYTES,
    )


def _encode(vocabulary: Vocabulary, texts: pa.StringArray) -> dict[str, pa.Array]:
    return {"ids": vocabulary.encode(texts)}


def _round_trip(vocabulary: Vocabulary, texts: pa.StringArray) -> dict[str, pa.Array]:
    ids = vocabulary.encode(texts)
    return {"ids": ids, "decoded": vocabulary.decode(ids)}
