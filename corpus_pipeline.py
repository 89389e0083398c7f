"""Corpus pipeline: filter by quality and language, remove exact and near duplicates, and pack training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, whose labelled tables are used
to train the two classifiers. Every stage except packing returns a subset of its input rows with all columns intact.
Empty input produces empty output. The two filters evaluate each row on its text only. The two deduplication stages
also collapse repeated rows and drop rows with a null id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.exact_dedup import exact_duplicates
from starcast.llm.near_dedup import near_duplicates
from starcast.llm.packing import pack
from starcast.llm.skew import prepare_id_lookup
from starcast.llm.vocabulary import tokenizer_file
from starcast.scratch import Scratch, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string."""
    scored = queries.quality_model(spark, sf_dir).score(_wrap_rows(docs))
    return scored.filter(F.col("score") >= queries.MIN_QUALITY).select("document.*")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the trained languages, or whose text is null or contains no letters."""
    identified = queries.language_model(spark, sf_dir).identify(_wrap_rows(docs))
    return identified.filter(~F.col("rejected")).select("document.*")


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null is treated as an empty string."""
    return _filter_by_decisions(docs, exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return _filter_by_decisions(docs, near_duplicates(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece with its position in the packed sequences. Null text yields only the EOS token."""
    return queries.piece_manifest(pack(docs, tokenizer_file(queries.BYTE_TOKENIZER)))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is materialized as Parquet in the shared directory, so losing
    an executor recomputes at most part of one stage. An output is released once the next one is written.
    """
    df = queries.read_table(spark, sf_dir, "documents")
    scratch = Scratch()
    for _, stage in STAGES:
        df = scratch.materialize(stage(spark, df, sf_dir))
        scratch.release(keep_latest=1)
    return df


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text and nest the full row in a struct, so its columns cannot collide with those a model adds."""
    return docs.select("text", F.struct("*").alias("document"))


def _filter_by_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply deduplication decisions. Only the few dropped or repeated ids are joined, so most rows avoid a shuffle."""
    decisions_by_id = decisions.groupBy(F.col("doc_id").alias("listed")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    flagged_ids = materialize(decisions_by_id.filter("NOT kept OR n > 1"))

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        lookup = prepare_id_lookup(ids.select("listed"), Scratch())
        return docs.join(lookup, docs["doc_id"] == lookup["listed"], how)

    unflagged_docs = join_on_id(flagged_ids, "left_anti").filter(
        F.col("doc_id").isNotNull()
    )
    return unflagged_docs.union(
        join_on_id(flagged_ids.filter("kept"), "left_semi").dropDuplicates(["doc_id"])
    )
