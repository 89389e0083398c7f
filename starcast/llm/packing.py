"""Pack documents into training sequences, placing lexically related documents next to each other."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    MEGABYTE,
    to_binary_array,
    lengths_to_offsets,
    to_string_array,
)
from starcast.llm.bm25 import CorpusStatistics, InvertedIndex, Terms
from starcast.llm.skew import bundle_duplicates, repartition_by_index, hash_partition_id
from starcast.llm.tasks import make_text_udf
from starcast.llm.vocabulary import Vocabulary, load_vocabulary

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
SEQUENCE_BITS = 32
ID_BYTES = 4


@dataclass(frozen=True)
class PackingSettings:
    """``end_id`` is appended to each document, and a seed's BM25 query uses its top ``query_terms`` terms by weight."""

    window: int = 1024
    end_id: int = 0
    query_terms: int = 32
    shard_bytes: int = 8 * MEGABYTE


def pack(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents and split them into pieces that fill sequences of ``window`` tokens, one row per piece.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``, a ``sequence_id``
    and an ``offset`` within that sequence, and its token ``ids`` as little-endian uint32 values. Every token belongs
    to exactly one piece.

    Documents are range-partitioned by topic into shards of about ``shard_bytes``. This tends to co-locate related
    documents while splitting oversized topics and heavily duplicated rows. Each shard has an inverted index, scored
    with corpus-wide statistics, and a seed's neighbours come from its own shard. Only a shard's last sequence can be
    short. Texts with a unique id are shuffled once.

    A null or empty text is encoded as just the end id. Duplicate rows are each packed, null ids are preserved, ties
    go to the smaller id, other columns are ignored, and empty input produces empty output. The result does not
    depend on input partitioning.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    statistics = CorpusStatistics.of(texts)
    broadcast_state = spark.sparkContext.broadcast(
        (load_vocabulary(tokenizer_path), statistics)
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), shard, *broadcast_state.value, settings)

    topic_span = make_text_udf(
        spark, partial(_topic_span, statistics.topic_offsets), "start long, size long"
    )("text")
    byte_offset = topic_span["start"] + hash_partition_id(
        topic_span["size"], "doc_id", "text", "bundle"
    )
    bundles = bundle_duplicates(texts, "doc_id", settings.shard_bytes)
    sharded = bundles.withColumn(
        "shard",
        F.call_function("div", byte_offset, F.lit(settings.shard_bytes)).cast("int"),
    )
    n_shards = math.ceil(statistics.topic_offsets[-1] / settings.shard_bytes)
    return (
        repartition_by_index(sharded, "shard", n_shards)
        .groupBy("shard")
        .applyInArrow(pack_shard, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``doc_ids`` and unpadded ``ids`` in order.

    ``offsets`` holds the start of each piece, so that a trainer can mask attention across documents.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    layout_columns = sorted_pieces["doc_id"].alias("doc_ids"), sorted_pieces[
        "offset"
    ].alias("offsets")
    return pieces.groupBy("sequence_id").agg(*layout_columns, ids.alias("ids"))


def pad_sequences(
    sequences: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pad the ``ids`` of assembled sequences to the window size with the end id, and add the unpadded ``length``.

    A sequence whose length is a power of two is not padded, since it can be batched with others of that length.
    """
    length = (F.octet_length("ids") / ID_BYTES).cast("int")
    padded = F.rpad(
        "ids",
        settings.window * ID_BYTES,
        F.lit(settings.end_id.to_bytes(ID_BYTES, "little")),
    )
    ids = F.when(F.bit_count(length) == 1, F.col("ids")).otherwise(padded)
    return sequences.withColumns({"length": length, "ids": ids})


def fill_windows(
    lengths: list[int], index: InvertedIndex, settings: PackingSettings
) -> Iterator[tuple[int, ...]]:
    """Yield (document, start, length, sequence, offset) for each piece.

    Each window starts with a seed document, followed by the seed's highest-scoring unused neighbours. A document
    that overflows the window is split, and its remainder seeds the next window.
    """
    used = np.zeros(len(lengths), bool)
    scores = np.zeros(len(lengths))
    sequence = offset = 0
    for _ in lengths:
        doc = int(scores.argmax())
        used[doc], scores[doc] = True, -1
        start, is_seed = 0, False
        while start < lengths[doc]:
            length = min(lengths[doc] - start, settings.window - offset)
            is_seed = offset == 0
            yield doc, start, length, sequence, offset
            start += length
            sequence, offset = divmod(
                sequence * settings.window + offset + length, settings.window
            )
        if is_seed:
            scores = np.where(
                used, -1.0, index.scores(index.query_of(doc, settings.query_terms))
            )


def _topic_span(topic_offsets: np.ndarray, texts: pa.StringArray) -> pa.StructArray:
    topics = Terms.of(texts).topics()
    starts = topic_offsets[topics]
    return pa.StructArray.from_arrays(
        [starts, topic_offsets[topics + 1] - starts], ["start", "size"]
    )


def _pack_shard(
    shard_id: int,
    shard: pa.Table,
    vocabulary: Vocabulary,
    statistics: CorpusStatistics,
    settings: PackingSettings,
) -> pa.Table:
    order = pc.sort_indices(
        shard, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    shard = shard.take(np.repeat(order, shard["n_rows"].to_numpy()[order]))
    texts = to_string_array(shard["text"])
    encoded = vocabulary.encode(texts)
    ends = encoded.offsets.to_numpy()[1:].astype(np.int64)
    ids = np.insert(encoded.values.to_numpy().astype("<u4"), ends, settings.end_id)
    doc_tokens = np.diff(ends, prepend=0) + 1

    pieces = sorted(
        fill_windows(doc_tokens.tolist(), InvertedIndex(texts, statistics), settings)
    )
    docs, starts, lengths, windows, offsets = np.array(pieces, np.int64).T
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(docs),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[docs],
            "sequence_id": shard_id << SEQUENCE_BITS | windows,
            "offset": offsets,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths) * ids.itemsize),
        }
    )
