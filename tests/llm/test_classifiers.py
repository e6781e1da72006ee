"""Tests for the quality and toxicity classifiers on documents not seen during training."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from dewline.llm import convolution, jobs, quality, toxicity
from dewline.llm.labelled import LabelledSample, draw_sample, get_training_labels
from dewline.llm.model_store import load_or_train_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TOXIC_WORDS,
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    generate_text,
)


def junk(seed: int) -> str:
    """Generate synthetic low-quality text: uppercased, pipe-delimited or repetitive."""
    words = generate_text(seed, 60).split()
    repetitive_text = " ".join(word for word in words[:6] for _ in range(10))
    return ("!! ".join(words).upper(), " | ".join(words), repetitive_text)[seed % 3]


def insulting(seed: int, n_words: int = 80) -> str:
    words = generate_text(seed, n_words).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), TOXIC_WORDS[seed % 3])
    return " ".join(words)


def make_sample(negatives: list[str], positives: list[str]) -> LabelledSample:
    return LabelledSample(
        negatives + positives, np.repeat([0, 1], [len(negatives), len(positives)])
    )


@pytest.fixture(scope="module")
def quality_model():
    clean_texts = [generate_text(seed, 3 + seed % 90) for seed in range(100, 300)]
    return quality.fit_quality_model(
        make_sample([*map(junk, range(60))], clean_texts), steps=2_000
    )


@pytest.fixture(scope="module")
def toxicity_model():
    non_toxic_texts = [generate_text(seed, 80) for seed in range(100, 400)]
    return convolution.fit_convolution(
        make_sample(non_toxic_texts, [*map(insulting, range(90))])
    )


def test_training_labels_exclude_invalid_and_held_out_rows(spark):
    rows = [(doc_id, doc_id % 2, 0) for doc_id in range(30)]
    labels_df = make_corpus_df(
        spark, "labels", [*rows, (None, 1, 1), (31, None, 0), (32, 7, 0), (0, 1, 0)]
    )
    expected = {
        doc_id: label
        for doc_id, label, _ in rows
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    assert collect_by_id(
        get_training_labels(labels_df, "quality"), "label"
    ) == expected | {0: 1}


def test_sample_respects_limits_without_truncating_or_duplicating_texts(spark):
    texts = [generate_text(i // 2, 20) for i in range(200)] + ["long " * 5_000, None]
    docs_df = make_documents_df(spark, texts)
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") >= 190).cast("int").alias("label")
    )
    sample = draw_sample(docs_df, labels_df, max_per_class=20, max_chars=3_000)
    assert 2_500 < sum(map(len, sample.texts)) <= 3_000
    assert len(set(sample.texts)) == len(sample.texts) and set(sample.texts) <= {
        *texts,
        "",
    }
    assert 0 < sample.labels.sum() and (sample.labels == 0).sum() <= 20
    assert (
        draw_sample(docs_df.repartition(5), labels_df, 20, 3_000).texts == sample.texts
    )


def test_quality_filter_drops_unseen_low_quality_text_and_preserves_clean_rows(
    spark, quality_model
):
    clean_texts = [generate_text(seed, seed - 995) for seed in range(1_000, 1_060)] + [
        generate_text(0, 100_000)
    ]
    docs_df = make_documents_df(spark, [*clean_texts, *map(junk, range(2_000, 2_030))])
    docs_df = docs_df.union(
        make_corpus_df(
            spark, "documents", [(None, clean_texts[9]), (9, clean_texts[9])]
        )
    )
    filtered_rows = quality.filter_by_quality(docs_df, quality_model).collect()
    assert filtered_rows == [
        row for row in docs_df.collect() if row.text in clean_texts
    ]


def test_detects_single_toxic_word_at_any_position_in_long_text(toxicity_model):
    words = ["anbe"] * (3 * convolution.WINDOW_WORDS)
    positions = [
        0,
        *range(convolution.WINDOW_WORDS - 4, convolution.WINDOW_WORDS + 1),
        len(words),
    ]
    texts = [" ".join([*words[:pos], "“ZORBLAT!”", *words[pos:]]) for pos in positions]
    assert (toxicity_model.scores(texts) > 0.7).all()
    assert toxicity_model.scores([" ".join(words)])[0] < 0.3
    assert (toxicity_model.scores([*map(insulting, range(1_000, 1_050))]) > 0.7).all()
    assert (
        toxicity_model.scores([generate_text(seed, 80) for seed in range(1_000, 1_050)])
        < 0.7
    ).all()


def test_multiple_unseen_words_with_ambiguous_stem_score_higher_than_one():
    def make_texts(seeds: range, n_ambiguous: int) -> list[str]:
        """Generate texts with synthetic words that share a stem and are unique to each text."""
        return [
            " ".join(
                f"{generate_text(10 * seed + n, 20)} zorbla{seed}x{n}"
                for n in range(n_ambiguous)
            )
            for seed in seeds
        ]

    non_toxic_texts = [generate_text(seed, 80) for seed in range(300)] + make_texts(
        range(100, 130), 1
    )
    model = convolution.fit_convolution(
        make_sample(non_toxic_texts, make_texts(range(200, 300), 6))
    )
    assert (model.scores(make_texts(range(400, 450), 1)) < 0.7).all()
    assert np.mean(model.scores(make_texts(range(500, 550), 6)) >= 0.7) >= 0.9


def test_wider_filters_learn_toxic_phrase_of_non_toxic_words():
    def make_texts(seeds: range, phrase: str) -> list[str]:
        return [
            f"{generate_text(seed, 4)} {phrase} {generate_text(10**6 + seed, 4)}"
            for seed in seeds
        ]

    sample = make_sample(
        make_texts(range(3_000), "away go"), make_texts(range(3_000), "go away")
    )
    model = convolution.fit_convolution(sample)
    test_seeds = range(5_000, 5_050)
    non_toxic_scores, toxic_scores = (
        model.scores(make_texts(test_seeds, phrase))
        for phrase in ("away go", "go away")
    )
    assert non_toxic_scores.max() < toxic_scores.min()


def test_score_depends_only_on_text(spark, quality_model, toxicity_model):
    texts = [*EDGE_CASE_TEXTS, junk(1), insulting(1)]
    docs_df = make_documents_df(spark, [*texts, *reversed(texts)]).coalesce(1)
    for score_col in (
        quality.quality_score(quality_model),
        toxicity.toxicity_score(toxicity_model),
    ):
        scores = [row[0] for row in docs_df.select(score_col).collect()]
        assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
            scores[1]
        )
        assert scores == pytest.approx(scores[::-1], abs=1e-6)


def test_loads_saved_model_without_retraining(spark, toxicity_model, tmp_path):
    model_cls = convolution.ConvolutionalModel
    texts = [insulting(1), generate_text(1, 30)]
    load_or_train_model(spark, str(tmp_path), model_cls, lambda: toxicity_model)
    loaded_model = load_or_train_model(spark, str(tmp_path), model_cls, pytest.fail)
    assert loaded_model.scores(texts).tolist() == toxicity_model.scores(texts).tolist()


def test_calibration_selects_best_threshold_closest_to_default_per_language(spark):
    def rows(
        lang: str | None, non_toxic_score: float, toxic_score: float, each: int = 10
    ) -> list[tuple]:
        return [(lang, non_toxic_score, 0), (lang, toxic_score, 1)] * each

    scored_rows = [
        *rows("sure", 0.01, 0.99),
        *rows("timid", 0.2, 0.455),
        *rows("eager", 0.805, 0.97),
        *rows("rare", 0.1, 0.5, each=9),
        *rows(None, 0.1, 0.5),
        ("sure", None, 1),
    ]
    schema = "lang string, score double, label int"
    thresholds_df = toxicity.calibrate_thresholds(
        spark.createDataFrame(scored_rows, schema)
    )
    assert collect_by_id(thresholds_df, "threshold") == {
        "sure": 0.7,
        "timid": 0.45,
        "eager": 0.81,
    }


def test_toxicity_filter_applies_per_language_thresholds(spark, toxicity_model):
    rows = [
        (1, insulting(5), "en"),
        (2, insulting(5), None),
        (3, insulting(5), "lenient"),
    ]
    rows += [
        (4, generate_text(5, 50), "strict"),
        (5, generate_text(5, 50), None),
        (None, None, "en"),
    ] * 2
    thresholds_df = spark.createDataFrame(
        [("lenient", 1.1), ("strict", 0.0)], ["lang", "threshold"]
    )
    docs_df = make_corpus_df(spark, "documents", rows)
    filtered_rows = toxicity.filter_non_toxic(
        docs_df, toxicity_model, thresholds_df
    ).collect()
    assert filtered_rows == [
        row for row in docs_df.collect() if row.doc_id in (3, 5, None)
    ]


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least"),
    [
        (jobs.score_quality, "quality", 0.5, 0.98),
        (jobs.score_toxicity, "toxic", 0.7, 0.94),
    ],
)
def test_accuracy_on_held_out_split(spark, fleet_data, job, label, threshold, least):
    labels = collect_by_id(spark.read.parquet(f"{fleet_data}/labels.parquet"), label)
    rows = job(spark, fleet_data).collect()
    assert len(rows) == spark.read.parquet(f"{fleet_data}/documents.parquet").count()
    assert all(row.predicted == (row.score >= threshold) for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= least
    )
