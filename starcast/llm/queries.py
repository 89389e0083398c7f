"""Queries that run each operator on a full corpus table, stored as ``<name>.parquet`` in the corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import filesystem
from starcast.llm import bpe
from starcast.llm.arrays import MEGABYTE
from starcast.llm.exact_dedup import exact_duplicates
from starcast.llm.extraction import extract_text
from starcast.llm.hash_forest import nearest_neighbours
from starcast.llm.language import LanguageModel, fit_languages
from starcast.llm.near_dedup import near_duplicates
from starcast.llm.packing import pack
from starcast.llm.quality import QualityModel, fit_quality
from starcast.llm.sharding import assign_shards
from starcast.llm.token_counts import count_tokens
from starcast.llm.vocabulary import tokenizer_file

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.3
CONTEXT_TOKENS = 2048
N_SHARDS = 8
QUERY_EVERY = 100


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Small tables may have a single row group, so they are repartitioned for parallelism."""
    path = f"{corpus_dir}/{name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    size_mb = filesystem.get_size_and_file_count(spark, path)[0] // MEGABYTE
    return df.repartition(min(size_mb, n_cores)) if 1 < size_mb < 4 * n_cores else df


def held_out() -> Column:
    """Return a predicate for the holdout set, the 20% of ids excluded from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    return fit_quality(read_table(spark, corpus_dir, "documents"), labels)


def language_model(spark: SparkSession, corpus_dir: str) -> LanguageModel:
    return fit_languages(read_table(spark, corpus_dir, "documents").filter(~held_out()))


def score_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets ``MIN_QUALITY``."""
    scored = quality_model(spark, corpus_dir).score(
        read_table(spark, corpus_dir, "documents")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def count_document_tokens(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counted = count_tokens(
        read_table(spark, corpus_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def encode_and_decode(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text, for comparing tokenizations."""
    encoded = bpe.round_trip(
        read_table(spark, corpus_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Build a manifest of the shuffled corpus with each document's size, checksum, shard and slot."""
    manifest = read_table(spark, corpus_dir, "documents").select(
        "doc_id",
        (_n_bytes() + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest, N_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    return extract_text(read_table(spark, corpus_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def find_near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicates(read_table(spark, corpus_dir, "documents"))


def find_exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from that group."""
    return exact_duplicates(read_table(spark, corpus_dir, "documents"))


def search_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose id is a multiple of ``QUERY_EVERY``."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def pack_documents(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return the position of each document piece."""
    docs = read_table(spark, corpus_dir, "documents")
    return piece_manifest(pack(docs, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)))


def identify_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's closest language, the cosine similarity, and whether the match is rejected as too weak."""
    predictions = language_model(spark, corpus_dir).identify(
        read_table(spark, corpus_dir, "documents")
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def piece_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
