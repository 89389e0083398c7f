"""Tests for the quality and language classifiers, evaluated on held-out data."""

import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import byte_cnn, queries
from starcast.llm.language import LanguageModel, fit_languages
from starcast.llm.quality import QualityModel, fit_quality
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_test_df,
    junk,
    prose,
    read_rows,
)

TRAINING_LANGUAGES = ["en", "de", "es"]


def labels(spark, rows):
    return create_test_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def create_labelled_df(spark, rows):
    return create_test_df(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def quality(spark):
    texts = [prose(doc_id) if doc_id % 4 else junk(doc_id) for doc_id in range(200)]
    valid_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (200, 0), (999, 0)]
    return fit_quality(
        documents(spark, enumerate([*texts, None])),
        labels(spark, valid_labels + edge_case_labels),
        max_rows=150,
        steps=120,
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (language, prose(seed, language=language))
        for language in TRAINING_LANGUAGES
        for seed in range(60)
    ]
    edge_case_rows = [
        (None, prose(0, language="ru")),
        ("xx", None),
        ("xx", "123"),
        rows[0],
        rows[0],
    ]
    return fit_languages(
        create_labelled_df(spark, rows + edge_case_rows), max_rows_per_language=40
    )


def test_chunks_cover_each_window_exactly_once():
    texts = ["", "é" * 96, prose(1, 300), "z" * 193]
    chunks = byte_cnn.Chunks.covering(pa.array(texts))
    width = byte_cnn.WIDTH
    for text, start, stop in zip(
        map(str.encode, texts), chunks.offsets, chunks.offsets[1:]
    ):
        windows = [
            row[i : i + width].tobytes()
            for row in chunks.data[start:stop]
            for i in range(byte_cnn.CHUNK_STRIDE)
        ]
        assert windows == [
            text[i : i + width].ljust(width, b"\xff") for i in range(len(windows))
        ]
        assert len(windows) >= len(text)


def test_gradients_match_finite_differences():
    chunks = byte_cnn.Chunks.covering(pa.array([prose(1), junk(2), "a"]))
    rng = np.random.default_rng(0)
    trained_weights = byte_cnn.train(chunks, np.array([1, 0, 1]), steps=5, seed=0)
    weights = {
        name: value.astype(np.float64) for name, value in trained_weights.items()
    }
    forward = byte_cnn._ForwardPass(weights, chunks, training=True)
    for name, gradient in forward.gradients(forward.probability - 1).items():
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed = byte_cnn._ForwardPass(
            weights | {name: weights[name] + delta}, chunks
        )
        assert np.log(
            forward.probability / perturbed.probability
        ).sum() == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_quality_score_uses_full_text(spark, quality):
    texts = [
        prose(900),
        junk(901),
        prose(902, 400) + junk(903, 9000),
        junk(904, 400) + prose(905, 9000),
    ]
    scored_df = quality.score(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert [round(row.score) for row in scored_df.collect()] == [1, 0, 0, 1]


def test_edge_case_texts_get_valid_probabilities_and_null_scores_as_empty(
    spark, quality
):
    docs_df = documents(spark, enumerate([*EDGE_CASE_TEXTS, "a"]))
    scored_df = quality.score(docs_df)
    scores = [
        score for _, score in sorted(to_tuples(scored_df.select("doc_id", "score")))
    ]
    assert scored_df.columns == docs_df.columns and all(
        0 <= score <= 1 for score in scores
    )
    assert (scores[0], scores[4]) == pytest.approx((scores[1], scores[-1]))
    assert to_tuples(quality.score(documents(spark, []))) == []


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, known, score):
    docs_df = documents(spark, enumerate(["one", "two"]))
    scored_df = fit_quality(docs_df, labels(spark, known)).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_held_out_quality_accuracy_on_sample_corpus(spark, sample_tables):
    true_labels = dict(read_rows(sample_tables, "labels", "doc_id", "quality"))
    rows = queries.score_quality(spark, sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    assert (
        fmean(
            row.predicted == true_labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in true_labels
        )
        >= 0.95
    )


def test_accepts_trained_languages_at_any_length_and_rejects_unseen(spark, languages):
    rows = [
        (language, prose(777, length, language))
        for language in [*TRAINING_LANGUAGES, "ru"]
        for length in (2, 30, 5000)
    ]
    rows.append(("de", prose(1, 200, "en") + " " + prose(2, 8000, "de")))
    for row in languages.identify(create_labelled_df(spark, rows)).collect():
        assert row.rejected == (row.lang == "ru") and row.lang_pred in (
            [row.lang] if row.lang != "ru" else TRAINING_LANGUAGES
        )
    assert sorted(set(languages.languages)) == sorted(TRAINING_LANGUAGES) and len(
        languages.languages
    ) > len(TRAINING_LANGUAGES)


def test_language_is_undetermined_for_texts_without_letters(spark, languages):
    identified_df = languages.identify(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    ).orderBy("doc_id")
    predictions = to_tuples(identified_df.select("lang_pred", "score", "rejected"))
    assert predictions[:4] == [("und", 0.0, True)] * 4
    assert [language in TRAINING_LANGUAGES for language, *_ in predictions[4:]] == [
        True,
        False,
        True,
        True,
        True,
    ]
    assert to_tuples(languages.identify(documents(spark, []))) == []


def test_language_is_undetermined_without_training_data(spark):
    identified_df = fit_languages(create_labelled_df(spark, [])).identify(
        documents(spark, [(1, "text")])
    )
    assert_same_rows(
        identified_df.select("lang_pred", "score", "rejected"), [("und", 0.0, True)]
    )


def test_saved_models_round_trip_and_reject_overwrite_or_wrong_type(
    spark, quality, languages, tmp_path
):
    quality_path = str(tmp_path / "quality.npz")
    language_path = str(tmp_path / "languages.npz")
    quality.save(spark, quality_path)
    languages.save(spark, language_path)
    docs_df = documents(
        spark,
        enumerate([None, junk(1), prose(2, language="de"), prose(3, language="ru")]),
    )
    assert_same_rows(
        QualityModel.load(spark, quality_path).score(docs_df), quality.score(docs_df)
    )
    assert_same_rows(
        LanguageModel.load(spark, language_path).identify(docs_df),
        languages.identify(docs_df),
    )
    with pytest.raises(FileExistsError):
        quality.save(spark, language_path)
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, language_path)


def test_held_out_language_accuracy_on_sample_corpus(spark, sample_tables):
    true_labels = dict(read_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = queries.identify_languages(spark, sample_tables).collect()
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )
    assert len(rows) == len(true_labels) and fmean(row.rejected for row in rows) < 0.01
