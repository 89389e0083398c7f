"""Helpers for building small test corpora. All texts, including the low-quality samples, are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES_BY_LANGUAGE = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ver ge keit ä ß ü zu pf lich".split(),
    "es": "ción os as ñ ue ado que ll rr mente ez ja".split(),
    "ru": "по ст но ва ен ко ра ть ый же".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "1234 !?",
    "a",
    "\0",
    "İß é 中文 😀",
    "x" * 30_000,
    "long text " * 150_000,
]
# Names of output and intermediate columns used by the operators.
CONFLICTING_COLUMN_NAMES = "score rejected content key salt shard group node root weight host number row kept document winner".split()


def prose(seed: int, n_words: int = 80, language: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def junk(seed: int, n_words: int = 60) -> str:
    words = prose(seed, n_words).split()
    return ["### ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def create_test_df(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    """Create a multi-partition DataFrame from ``rows``, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_test_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                Path(corpus_dir) / f"{table_name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )
