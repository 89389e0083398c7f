"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language."""

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.arrays import (
    MEGABYTE,
    get_string_buffers,
    count_terms,
    lengths_to_offsets,
    lengths_to_segment_ids,
    reduce_segments,
    text_slices,
    to_string_array,
    whole,
)
from starcast.llm.model_files import load_arrays, save_arrays
from starcast.llm.tasks import sum_over_texts, make_text_udf, with_struct_fields
from starcast.scratch import Scratch

UNDETERMINED = "und"
LONGEST_NGRAM, FEATURE_BITS = 4, 16
N_FEATURES = 1 << FEATURE_BITS
# Limits the size of the model and of the broadcast sample ids.
MAX_LANGUAGES = 256
SLICE_BYTES = MEGABYTE // 4
# Short texts match few n-grams: a text of n letters scores about sqrt(n / (n + this)) times a long text's similarity.
HALF_SATURATION_LETTERS = 1000
KMEANS_ITERATIONS = 6

_PREDICTION_SCHEMA = {"lang_pred": "string", "score": "double", "rejected": "boolean"}
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """Column ``c`` of ``centroids`` is a unit vector for ``languages[c]``, and ``closeness[c]`` is the typical
    cosine similarity between a long text in that language and its nearest centroid."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    closeness: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        return cls(**load_arrays(spark, path, "language"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file. Fails if the file already exists."""
        save_arrays(spark, path, "language", vars(self))

    def identify(self, docs: DataFrame, min_closeness: float = 0.3) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

        The first two are the nearest centroid's language and cosine similarity, with ties broken by language name.
        A text is rejected if its score is below ``min_closeness`` times the expected score for its language and
        length. Null texts and texts without letters are labelled ``und``, score 0 and are rejected, as is every text
        if the model had no training data. All rows and other columns are preserved, and existing columns with these
        names are overwritten.
        """
        return_type = f"struct<{', '.join(map(' '.join, _PREDICTION_SCHEMA.items()))}>"
        predict_udf = make_text_udf(
            docs.sparkSession,
            functools.partial(self._judge, min_closeness),
            return_type,
            SLICE_BYTES,
        )
        return with_struct_fields(docs, predict_udf("text"), _PREDICTION_SCHEMA)

    def _judge(self, min_closeness: float, texts: pa.StringArray) -> pa.StructArray:
        vectors = _Vectors.of(texts, self.idf)
        similarities = vectors.dot(self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1).astype(np.float64)
        languages = np.where(
            vectors.n_letters > 0, self.languages[nearest], UNDETERMINED
        )
        below_threshold = (
            scores < min_closeness * self.closeness[nearest] * vectors.reach
        )
        return pa.StructArray.from_arrays(
            [languages, scores, below_threshold | (scores == 0)],
            list(_PREDICTION_SCHEMA),
        )


def fit_languages(
    docs: DataFrame, centroids_per_language: int = 4, max_rows_per_language: int = 1000
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``, ignoring rows with a null label or no letters.

    Document frequencies are computed over all remaining rows. Each language is clustered in its own task, on a
    sample of at most ``max_rows_per_language`` distinct texts: texts are hashed into that many buckets, and each
    bucket's minimum hash is selected. Buckets are aggregated independently, so no task processes an entire language.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    totals = sum_over_texts(
        labelled, _document_frequencies, N_FEATURES + 1, SLICE_BYTES
    )
    idf = (1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))).astype(np.float32)

    def fit_centroids(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        centroids, median_similarity = _fit_spherical_kmeans(
            list(_vector_slices(batches, idf)), centroids_per_language
        )
        yield pa.record_batch(
            {
                "lang": [key[0].as_py()],
                "centroids": [centroids.ravel()],
                "closeness": [median_similarity],
            }
        )

    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    buckets = hashed.groupBy(
        "lang", F.pmod("draw", F.lit(max_rows_per_language)).alias("lot")
    )
    with Scratch() as scratch:
        sample_keys = scratch.materialize(
            buckets.agg(F.min("draw").alias("draw")).drop("lot")
        )
        n_languages = sample_keys.select("lang").distinct().count()
        if n_languages > MAX_LANGUAGES:
            raise ValueError(
                f"lang has {n_languages} values, and at most {MAX_LANGUAGES} are supported."
            )
        if not n_languages:
            return LanguageModel(
                idf,
                np.zeros((N_FEATURES, 1), np.float32),
                np.array([UNDETERMINED]),
                np.zeros(1),
            )
        sample = hashed.join(
            F.broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).dropDuplicates(["lang", "draw"])
        fitted = sample.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, centroids array<float>, closeness double"
        )
        languages = fitted.toArrow().sort_by("lang")

    language_indices = lengths_to_segment_ids(
        pc.list_value_length(languages["centroids"]).to_numpy() // N_FEATURES
    )
    centroids = (
        whole(languages["centroids"])
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
        .T.copy()
    )
    labels = np.array(languages["lang"].to_pylist())
    return LanguageModel(
        idf,
        centroids,
        labels[language_indices],
        languages["closeness"].to_numpy()[language_indices],
    )


@dataclass(frozen=True)
class _Vectors:
    """Sparse unit vectors in CSR layout: text ``t`` has the entries ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, idf: np.ndarray) -> "_Vectors":
        rows, features, counts, n_letters = _count_ngrams(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1, dtype=rows.dtype))
        values = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
        values /= np.repeat(
            np.sqrt(reduce_segments(np.add, values**2, offsets)), np.diff(offsets)
        )
        return cls(offsets, features, values, n_letters)

    @property
    def reach(self) -> np.ndarray:
        return np.sqrt(self.n_letters / (self.n_letters + HALF_SATURATION_LETTERS))

    def entries(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(
            np.split(self.features, self.offsets[1:-1]),
            np.split(self.values, self.offsets[1:-1]),
        )

    def dot(self, centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                values @ centroids.take(features, axis=0)
                for features, values in self.entries()
            ]
        )


def _count_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, ...]:
    """Count hashed character n-grams over lowercased letters, with a single separator between words.

    Returns the (text index, n-gram hash, count) arrays, followed by the number of letters per text.
    """
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    codepoints = np.frombuffer(
        get_string_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = _letter_table().take(codepoints)
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[offsets[:-1]] = True
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))[
        keep_mask
    ]
    codepoints = (codepoints * is_letter)[keep_mask] + 1

    hashes = np.zeros(len(codepoints), np.uint32)
    ngram_rows = []
    features = []
    for shift in range(min(LONGEST_NGRAM, len(codepoints))):
        hashes = (
            hashes[: len(codepoints) - shift] ^ codepoints[shift:]
        ) * _HASH_MULTIPLIER
        is_valid = rows[: len(hashes)] == rows[shift:] if shift else codepoints > 1
        ngram_rows.append(rows[shift:][is_valid])
        features.append(hashes[is_valid] >> (32 - FEATURE_BITS))
    n_letters = np.add.reduceat(is_letter, offsets[:-1], dtype=np.int64)
    return (
        *count_terms(
            np.concatenate(ngram_rows), np.concatenate(features), FEATURE_BITS
        ),
        n_letters,
    )


@functools.cache
def _letter_table() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _document_frequencies(texts: pa.StringArray) -> np.ndarray:
    """Return each feature's document frequency, followed by the total number of texts."""
    return np.append(
        np.bincount(_count_ngrams(texts)[1], minlength=N_FEATURES), len(texts)
    )


def _vector_slices(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[tuple[np.ndarray, _Vectors]]:
    for batch in batches:
        texts = to_string_array(batch["text"])
        for rows in text_slices(texts, SLICE_BYTES):
            yield batch["draw"][rows].to_numpy(), _Vectors.of(texts[rows], idf)


def _fit_spherical_kmeans(
    slices: list[tuple[np.ndarray, _Vectors]], n_clusters: int
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means, assigning the initial clusters by text hash.

    Returns the centroids and the median length-adjusted cosine similarity.
    """
    text_hashes, batches = zip(*slices)
    assignments = np.concatenate(text_hashes) % n_clusters
    entries = [entry for batch in batches for entry in batch.entries()]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, N_FEATURES))
        for cluster, (features, values) in zip(assignments, entries):
            sums[cluster, features] += values
        sums = sums[np.unique(assignments)]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
        ).astype(np.float32)
        centroids_t = centroids.T.copy()
        similarities = np.concatenate([batch.dot(centroids_t) for batch in batches])
        assignments = similarities.argmax(axis=1)
    length_factors = np.concatenate([batch.reach for batch in batches])
    return centroids, float(
        np.median(similarities.max(axis=1) / length_factors.clip(1e-9))
    )
