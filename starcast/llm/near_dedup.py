"""Near-duplicate detection using LSH banding of DartMinHash signatures, with exact verification on the texts."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    MEGABYTE,
    get_string_buffers,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    to_string_array,
)
from starcast.llm.components import Comparison, connected_components, link_within_groups
from starcast.llm.darts import shingle_counts, compute_minhash_signatures
from starcast.llm.skew import count_duplicates, prepare_id_lookup, join_groups
from starcast.llm.tasks import map_texts
from starcast.scratch import Scratch, materialize

# For a pair at the threshold, signature agreement falls this many standard deviations below its mean once in 100,000.
AGREEMENT_MARGIN = 4.5


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are near duplicates if the weighted Jaccard similarity of their shingle counts reaches ``threshold``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** band_width) ** n_bands``, which by
    default is one in 200,000 at the threshold. A task compares at most about twice ``block_rows`` rows, or twice
    ``block_bytes`` of text, at a time; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 40
    band_width: int = 6
    block_rows: int = 1024
    block_bytes: int = 4 * MEGABYTE

    @property
    def length(self) -> int:
        return self.n_bands * self.band_width

    def sign(self, texts: pa.StringArray) -> dict[str, pa.Array]:
        signatures = compute_minhash_signatures(
            shingle_counts(texts, self.shingle_words), self.length
        )
        return {
            "signature": to_binary_array(
                signatures.ravel(), np.arange(len(texts) + 1) * self.length
            )
        }

    def compare_signatures(self, block: pa.RecordBatch) -> Comparison:
        """Return a comparison that matches candidate near duplicates by signature agreement."""
        signatures = get_string_buffers(block["signature"])[0].reshape(-1, self.length)
        stddev = math.sqrt(self.length * self.threshold * (1 - self.threshold))
        min_matches = self.length * self.threshold - AGREEMENT_MARGIN * stddev
        return (
            lambda row, others: (
                signatures.take(others, axis=0) == signatures[row]
            ).sum(axis=1, dtype=np.uint16)
            >= min_matches
        )

    def compare_texts(self, block: pa.RecordBatch) -> Comparison:
        """Return a comparison that matches near duplicates by exact weighted Jaccard similarity.

        Shingle counts are integers, so the intersection weight equals the number of shared regions.
        """
        is_candidate = self.compare_signatures(block)
        texts = to_string_array(block["text"])
        batches = [
            shingle_counts(texts[rows], self.shingle_words).regions()
            for rows in text_slices(texts, MEGABYTE)
        ]
        region_ids, unique_regions = pd.factorize(
            np.concatenate([batch.elements for batch in batches])
        )
        sizes = np.concatenate([np.diff(batch.offsets) for batch in batches])
        offsets = lengths_to_offsets(sizes)
        last_seen_row = np.full(len(unique_regions), -1, np.int32)

        def is_near_duplicate(row: int, others: np.ndarray) -> np.ndarray:
            matches = is_candidate(row, others)
            if matches.any():
                others = others[matches]
                last_seen_row[region_ids[offsets[row] : offsets[row + 1]]] = row
                is_shared = (
                    last_seen_row[
                        region_ids[concat_ranges(offsets[others], sizes[others])]
                    ]
                    == row
                )
                intersection = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
                )
                matches[matches] = (
                    intersection / (sizes[row] + sizes[others] - intersection)
                    >= self.threshold
                )
            return matches

        return is_near_duplicate


def near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its class) and ``kept`` (whether the two match).

    A class is a connected component of near duplicates; a document without any forms a singleton class. Identical
    texts are deduplicated before comparison. Rows are bucketed by signature band and clustered by full signature,
    and only texts in the same cluster are shuffled together and compared exactly.

    Null, empty and blank texts form one class. Rows with a null id are dropped, duplicate rows get the same result,
    other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    texts = texts.where(F.col("doc_id").isNotNull())
    with Scratch() as scratch:
        hashed = texts.withColumn("digest", _text_digest())
        signatures = scratch.materialize(
            map_texts(hashed, similarity.sign, "signature binary", MEGABYTE // 2)
        )
        by_digest = signatures.groupBy("digest", "signature")
        unique_docs = scratch.materialize(
            by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("n_copies"))
        )
        classes = _find_duplicate_classes(
            _find_candidate_clusters(unique_docs, similarity, scratch),
            unique_docs,
            texts,
            similarity,
            scratch,
        )

        class_id = F.coalesce("root", "node").alias("class_id")
        digest_classes = scratch.materialize(
            unique_docs.join(classes, "node", "left").select(
                "digest", "n_copies", class_id
            )
        )
        is_canonical = (F.col("doc_id") == F.col("class_id")).alias("kept")
        return materialize(
            join_groups(signatures, digest_classes, "digest", "n_copies").select(
                "doc_id", "class_id", is_canonical
            )
        )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _find_candidate_clusters(
    unique_docs: DataFrame, similarity: SimilaritySettings, output_scratch: Scratch
) -> DataFrame:
    """Return the connected components of pairs that share a band and have sufficient signature agreement."""
    width = similarity.band_width
    band_keys = [
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(similarity.n_bands)
    ]
    bands = unique_docs.select("node", F.explode(F.array(*band_keys)).alias("group"))
    buckets = bands.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    # Near duplicates collide in many bands, so keep only one bucket per distinct set of members.
    unique_buckets = (
        buckets.where("size > 1")
        .groupBy("size", "who")
        .agg(F.min("group").alias("group"))
    )
    with Scratch() as scratch:
        bucketed = join_groups(
            bands, scratch.materialize(unique_buckets.drop("who")), "group", "size"
        )
        members = bucketed.join(unique_docs, "node").select(
            "group", "node", "signature", F.lit(1).alias("weight")
        )
        compare = similarity.compare_signatures
        return connected_components(
            link_within_groups(
                scratch.materialize(members), compare, similarity.block_rows, scratch
            ),
            output_scratch,
        )


def _find_duplicate_classes(
    clusters: DataFrame,
    unique_docs: DataFrame,
    texts: DataFrame,
    similarity: SimilaritySettings,
    output_scratch: Scratch,
) -> DataFrame:
    """Return the connected components of verified near duplicates. Each lies within one candidate cluster."""
    weight = F.greatest(
        F.octet_length("text"), F.lit(similarity.block_bytes // similarity.block_rows)
    )
    with Scratch() as scratch:
        candidate_ids = prepare_id_lookup(clusters.select("node"), scratch)
        candidate_texts = texts.withColumnRenamed("doc_id", "node").join(
            candidate_ids, "node", "left_semi"
        )
        deduplicated = count_duplicates(candidate_texts, "node", scratch).withColumn(
            "digest", _text_digest()
        )
        clustered = clusters.join(unique_docs, "node").join(
            deduplicated, ["node", "digest"]
        )
        members = clustered.select(
            F.col("root").alias("group"),
            "node",
            "signature",
            "text",
            weight.alias("weight"),
        )
        compare = similarity.compare_texts
        return connected_components(
            link_within_groups(
                scratch.materialize(members), compare, similarity.block_bytes, scratch
            ),
            output_scratch,
        )
