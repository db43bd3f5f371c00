"""Tests for the label model and the three classifiers: held-out accuracy, gradients and edge cases."""

import zlib

import numpy as np
import pytest

from mixlake.llm import queries
from mixlake.llm.label_model import LabelModel
from mixlake.llm.language import (
    WINDOW_BYTES,
    LanguageModel,
    fit_language_model,
    identify_language,
)
from mixlake.llm.quality import drop_low_quality, fit_quality_model, score_quality
from mixlake.llm.tables import read_corpus_table
from mixlake.llm.toxicity import fit_toxicity_model, score_toxicity
from mixlake.llm.training import balanced_sample, sample_by_labels
from mixlake.operators.frames import with_columns
from tests.comparing import collect_rows
from tests.llm.texts import column, make_documents, generate_text

FOREIGN_SYLLABLES = "sch ör tz ün pf ß eck arn ulm".split()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.8, 0.7, 0.55])
    specificity = np.array([0.9, 0.6, 0.85, 0.5])
    true_labels = np.where(rng.random((60_000, 1)) < 0.3, 1, -1)
    is_correct = rng.random((len(true_labels), 4)) < np.where(
        true_labels > 0, sensitivity, specificity
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random(is_correct.shape) < 0.8
    )
    initial_model = LabelModel(0.5, np.full(4, 0.7), np.full(4, 0.7))
    model = initial_model.refined(
        *np.unique(votes, axis=0, return_counts=True), steps=500
    )
    assert [model.prior, *model.right_on_yes, *model.right_on_no] == pytest.approx(
        [0.3, *sensitivity, *specificity], abs=0.03
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    examples = with_columns(
        make_documents(
            spark, [generate_text(100, seed) for seed in range(600)] + [None]
        ),
        label="doc_id % 60 = 1",
    )
    sample = balanced_sample(examples, 60_000)
    assert 30_000 < sum(map(len, sample.texts)) <= 60_000
    assert sum(sample.labels) == 10
    assert balanced_sample(examples.repartition(5), 60_000) == sample


def test_sample_by_labels_matches_sampling_after_join(spark):
    docs = make_documents(
        spark, [generate_text(100, seed) for seed in range(300)] + [None, ""]
    )
    labels = docs.filter("doc_id % 7 > 0").selectExpr(
        "doc_id", "if(doc_id = 2, NULL, doc_id % 30 = 1) AS label", "size"
    )
    expected = balanced_sample(
        docs.select("doc_id", "text").join(labels, "doc_id"), 60_000
    )
    assert sample_by_labels(docs, labels, 60_000) == expected and 0 < sum(
        expected.labels
    ) < len(expected.labels)
    assert sample_by_labels(
        docs.union(docs), labels.union(labels), 10**7
    ) == sample_by_labels(docs, labels, 10**7)
    assert sample_by_labels(docs, labels.filter("false"), 60_000) == ([], [])


def test_quality_predictions_match_unseen_labels(spark, data_dir):
    scored = queries.quality_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        collect_rows(
            scored.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_quality_filter_drops_junk_blank_and_null_texts(spark):
    good = [generate_text(3 + seed * 7 % 200, seed) for seed in range(120)] + [
        generate_text(100_000, 0)
    ]
    # Deliberately corrupted for the test.
    junk = [generate_text(60, seed).replace(" ", "### ") for seed in range(12)] + [
        f"spam{seed} " * 70 for seed in range(12)
    ]
    docs = make_documents(spark, [*good, good[0], *junk, "", " \n", None])
    model = fit_quality_model(docs)
    assert column(score_quality(docs, model), "kept") == [True] * (len(good) + 1) + [
        False
    ] * (len(junk) + 3)
    assert (
        sorted(collect_rows(drop_low_quality(docs, model)))
        == collect_rows(docs)[: len(good) + 1]
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    true_langs = dict(
        collect_rows(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
        )
    )
    predictions = collect_rows(queries.language_id(spark, data_dir))
    assert sorted(row[:2] for row in predictions) == [
        (i, zlib.crc32(str(i).encode()) % 4 == 2) for i in sorted(true_langs)
    ]
    assert (
        np.mean(
            [
                predicted_lang == true_langs[i]
                for i, held_out, predicted_lang, _ in predictions
                if held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_language_id_handles_edge_cases(spark):
    texts = [
        (
            generate_text(80, seed, FOREIGN_SYLLABLES)
            if seed % 2
            else generate_text(80, seed)
        )
        for seed in range(40)
    ]
    texts += ["123", None, "x"]
    lang_expr = "CASE WHEN doc_id = 42 THEN NULL WHEN doc_id >= 40 THEN 'none' WHEN doc_id % 2 = 1 THEN 'b' ELSE 'a' END"
    model = fit_language_model(
        with_columns(make_documents(spark, texts), lang=lang_expr), steps=60
    )
    mostly_foreign_text = (
        f"{generate_text(2000, 0)} {generate_text(80_000, 1, FOREIGN_SYLLABLES)}"
    )
    predictions = identify_language(
        make_documents(
            spark, [None, "", "12 + 3 😀", "Kalemi vowa", mostly_foreign_text]
        ),
        model,
    )
    assert model.languages == ["a", "b"]
    assert column(predictions, "lang_pred") == ["und", "und", "und", "a", "b"]
    assert column(predictions, "score")[:3] == [0, 0, 0]


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [rng.normal(size=(width, 256, 2)) for width in (1, 3)]
    model = LanguageModel("abc", filter_banks, rng.normal(size=(4, 3)) / 5, np.zeros(3))
    windows = rng.integers(97, 123, (5, WINDOW_BYTES)).astype(np.uint8)
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(
        [*filter_banks, model.output, model.bias],
        model.gradients(windows, labels),
        strict=True,
    ):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_toxicity_accuracy_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    flag_rates = dict(
        collect_rows(scored.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01


def test_toxicity_model_handles_unseen_misspellings_and_edge_cases(spark):
    # The insult and its misspellings are made up for the test.
    texts = [
        f"{generate_text(50, seed)} {'snorglewix' * (seed % 4 == 0)}"
        for seed in range(200)
    ] + [None]
    model = fit_toxicity_model(
        with_columns(
            make_documents(spark, texts),
            toxic="if(doc_id = 1, NULL, int(doc_id % 4 = 0))",
        )
    )
    toxic_texts = [
        f"{generate_text(30, 300)} {word}"
        for word in ("SNORGLEWIX!", "snorglewixx", "ssnorglewix")
    ]
    toxic_texts.append(f"{generate_text(50_000, 301)} {'snorglewix ' * 2000}")
    scored = score_toxicity(
        make_documents(spark, [*toxic_texts, generate_text(50, 302), "", None]), model
    )
    assert column(scored, "predicted") == [1, 1, 1, 1, 0, 0, 0]
    assert all(0 <= score <= 1 for score in column(scored, "score"))


def test_models_handle_empty_input(spark):
    empty_df = with_columns(make_documents(spark, []), lang="'a'", toxic="1")
    single_doc_df = make_documents(spark, ["some words"])
    quality_model = fit_quality_model(empty_df)
    language_model = fit_language_model(empty_df)
    toxicity_model = fit_toxicity_model(empty_df)
    assert (
        column(score_quality(single_doc_df, quality_model), "score")
        == column(score_toxicity(single_doc_df, toxicity_model), "score")
        == [0.5]
    )
    assert column(identify_language(single_doc_df, language_model), "lang_pred") == [
        "und"
    ]
    for scored in (
        score_quality(empty_df, quality_model),
        identify_language(empty_df, language_model),
        score_toxicity(empty_df, toxicity_model),
    ):
        assert collect_rows(scored) == []
