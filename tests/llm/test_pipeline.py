"""Tests that each pipeline stage drops exactly the documents it is expected to reject."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starcast.scratch import materialize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import documents, apply_random_edits, junk, prose
from tests.llm.test_packing import assert_packed

CLEAN_TEXTS = {i: prose(i, 120, ["en", "de"][i % 2]) for i in range(100)} | {
    100: prose(100, 100_000)
}
# Exact dedup keeps the largest ID and near dedup the smallest, so these IDs ensure the originals are retained.
REJECTED_TEXTS_BY_REASON = {
    "quality": {i: junk(i) for i in range(200, 240)},
    "language": {i: prose(i, 80, "ru") for i in range(300, 320)}
    | dict.fromkeys(range(320, 325)),
    "exact_dedup": {-1: CLEAN_TEXTS[1], -2: CLEAN_TEXTS[2].capitalize()},
    "near_dedup": {
        400: apply_random_edits(CLEAN_TEXTS[3], 1, 0),
        401: apply_random_edits(CLEAN_TEXTS[4], 2, 0),
    },
}
TEXTS = CLEAN_TEXTS | {
    doc_id: text
    for rejected in REJECTED_TEXTS_BY_REASON.values()
    for doc_id, text in rejected.items()
}


def write_corpus(output_dir, texts) -> str:
    ids = pa.array(list(texts), pa.int64())
    languages = pa.array(
        [
            ["en", "de"][doc_id % 2] if doc_id in CLEAN_TEXTS else None
            for doc_id in texts
        ],
        pa.string(),
    )
    quality = pa.array(
        [int(doc_id not in REJECTED_TEXTS_BY_REASON["quality"]) for doc_id in texts],
        pa.int32(),
    )
    table = pa.table(
        {
            "doc_id": ids,
            "text": pa.array(texts.values(), pa.string()),
            "lang": languages,
        }
    )
    pq.write_table(table, output_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), TEXTS)


def test_each_stage_preserves_schema_and_drops_expected_rows(spark, corpus_dir):
    rows = [*TEXTS.items(), (5, CLEAN_TEXTS[5]), (None, CLEAN_TEXTS[6])]
    docs_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, corpus_dir))
        rows = [row for row in rows if row[0] not in REJECTED_TEXTS_BY_REASON[name]]
        if name == "exact_dedup":
            rows = [row for row in set(rows) if row[0] is not None]
        assert filtered_df.dtypes == docs_df.dtypes
        assert_same_rows(filtered_df, documents(spark, rows))
        docs_df = filtered_df


def test_end_to_end_run_packs_clean_documents(spark, corpus_dir):
    assert_packed(corpus_pipeline.run(spark, corpus_dir), list(CLEAN_TEXTS.items()))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert to_tuples(corpus_pipeline.run(spark, write_corpus(tmp_path, {}))) == []
