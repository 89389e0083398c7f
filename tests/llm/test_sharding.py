import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast.llm import queries
from starcast.llm.sharding import assign_shards, permute_index, write_shards
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows


def assert_balanced_and_contiguous(sharded_df, n_shards):
    assignments = sorted(to_tuples(sharded_df.select("slot", "shard")))
    assert assignments == [
        divmod(position, n_shards) for position in range(len(assignments))
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 7, 16, 17, 91, 10_001])
def test_permutation_is_bijective(spark, n_rows):
    positions_df = spark.range(n_rows).select(
        *[permute_index(F.col("id"), n_rows, seed) for seed in range(3)]
    )
    assert [sorted(column) for column in zip(*to_tuples(positions_df))] == [
        list(range(n_rows))
    ] * 3


def test_permutation_is_uncorrelated_across_adjacent_rows_and_seeds(spark):
    permuted_cols = [
        permute_index(F.col("id") + shift, 20_001, seed)
        for shift, seed in [(0, 0), (1, 0), (0, 1)]
    ]
    df = (
        spark.range(20_000)
        .select("id", *permuted_cols)
        .toDF("id", "position", "next", "reseeded")
    )
    assert all(
        abs(correlation) < 0.03
        for correlation in df.select(
            [F.corr("position", name) for name in ("id", "next", "reseeded")]
        ).first()
    )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "same id"),
        *[(99, "copy")] * 20,
    ]
    docs_df = documents(spark, rows).withColumn(
        "tags", F.create_map(F.lit("a"), "doc_id")
    )
    sharded_df = assign_shards(docs_df, 4)
    assert_balanced_and_contiguous(sharded_df, 4)
    assert_same_rows(
        sharded_df.select("doc_id", "text", "row"), [(*row, "extra") for row in rows]
    )
    assert_same_rows(assign_shards(docs_df.coalesce(1), 4), sharded_df)
    assert to_tuples(assign_shards(documents(spark, []), 4)) == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    slots = defaultdict(list)
    for file in sorted(tmp_path.rglob("*.parquet")):
        slots[file.parent.name] += pq.ParquetFile(file).read()["slot"].to_pylist()
    assert slots == {
        "shard=0": list(range(17)),
        "shard=1": list(range(17)),
        "shard=2": list(range(16)),
    }


def test_builds_sample_corpus_manifest_without_python_udfs(spark, sample_tables):
    manifest_df = queries.shard_documents(spark, sample_tables)
    rows = read_rows(sample_tables, "documents", "doc_id", "text")
    assert_balanced_and_contiguous(manifest_df, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in rows
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert not re.search(
        "Python|Arrow|Pandas",
        manifest_df._jdf.queryExecution().executedPlan().toString(),
    )
