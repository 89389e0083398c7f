"""Document quality scoring with a byte-level convolutional network."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import byte_cnn
from starcast.llm.arrays import get_string_buffers, to_binary_array, whole
from starcast.llm.byte_cnn import CHUNK_BYTES, Chunks
from starcast.llm.model_files import load_arrays, save_arrays
from starcast.llm.tasks import map_texts, make_text_udf


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier. Save it to get identical scoring on later crawls."""

    weights: byte_cnn.Weights

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(load_arrays(spark, path, "quality"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path``. Fails if the file already exists."""
        save_arrays(spark, path, "quality", self.weights)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality, using the full ``text`` as the only input.

        Null text is scored as an empty string. All rows and other columns are preserved, and an existing
        ``score`` column is replaced. Does not shuffle.
        """
        score_udf = make_text_udf(
            docs.sparkSession, partial(byte_cnn.probabilities, self.weights), "double"
        )
        return docs.withColumn("score", score_udf("text"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_chunks: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id`` and ``quality``, 0 or 1) from the texts in ``docs``.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of the id, and at most ``max_chunks``
    evenly spaced chunks per document. The defaults cap the sample at 25 MB regardless of corpus size. Labels that
    are null, out of range or have no matching document are ignored, and duplicate ids are reduced to their lowest
    label. With fewer than two classes, all texts get the same score (0.5 if there are no labels).
    """
    deduped = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    matched_labels = deduped.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    chunked = map_texts(labelled, partial(_sample_chunks, max_chunks), "chunks binary")
    sample = (
        chunked.groupBy("doc_id", "quality")
        .agg(F.max("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )

    data, offsets = get_string_buffers(whole(sample["chunks"]).cast(pa.binary()))
    chunks = Chunks(data.reshape(-1, CHUNK_BYTES), offsets // CHUNK_BYTES)
    return QualityModel(
        byte_cnn.train(
            chunks, sample["quality"].to_numpy().astype(np.int64), steps, seed
        )
    )


def _sample_chunks(most: int, texts: pa.StringArray) -> dict[str, pa.Array]:
    chunks = Chunks.covering(texts).thinned(np.arange(len(texts)), most, phase=0.5)
    return {
        "chunks": to_binary_array(chunks.data.ravel(), chunks.offsets * CHUNK_BYTES)
    }
