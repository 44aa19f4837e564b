"""Test the language, quality and toxicity classifiers: held-out accuracy, fitting and edge-case training data."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import INSULTS, collect_sorted_by_id, documents, generate_text
from txrisk.llm.arrays import sigmoid
from txrisk.llm.boosting import BoostingSettings, fit_trees
from txrisk.llm.language import (
    OneVsOneClassifier,
    fit_language_model,
    fit_svm,
    identify_language,
)
from txrisk.llm.quality import fit_quality_model, score_quality, with_statistics
from txrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from txrisk.sources.tables import create_local_dataframe


def accuracy(df, is_correct_expr):
    return df.agg(F.avg(F.expr(is_correct_expr).cast("int"))).first()[0]


def test_language_model_distinguishes_languages_within_family(held_out, language_model):
    classifiers = dict(
        zip(
            language_model.between_families.classes,
            language_model.within_families,
            strict=True,
        )
    )
    assert {
        family: (classifier.classes, len(classifier.weights))
        for family, classifier in classifiers.items()
    } == {
        "germanic": (["de", "en"], 1),
        "romance": (["es", "fr"], 1),
        "xx": (["xx"], 0),
    }
    assert (
        accuracy(
            identify_language(held_out, language_model),
            "lang_pred = lang AND score > 0.5",
        )
        >= 0.99
    )


def test_text_without_letters_is_undetermined_and_long_text_is_not_truncated(
    spark, language_model
):
    mostly_french = generate_text(Random(1), 2_000, "de") + generate_text(
        Random(2), 30_000, "fr"
    )
    *no_letter_rows, long_row = collect_sorted_by_id(
        identify_language(
            documents(spark, [None, "", "4 + ½ €", mostly_french]), language_model
        )
    )
    assert {row[1:] for row in no_letter_rows} == {("und", 0.0, "und")}
    assert (long_row.lang_pred, long_row.family_pred) == ("fr", "romance")


def test_tied_vote_predicts_first_class_with_low_confidence():
    cyclic_classifier = OneVsOneClassifier(
        ["a", "b", "c"], np.array([[0.0, 1.0], [0.0, -1.0], [0.0, 1.0]])
    )
    (predicted_class,), (confidence,) = cyclic_classifier.decide(np.zeros((1, 1)))
    assert predicted_class == 0 and confidence < 0.5


def test_svm_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 5)) / 3
    labels = np.where(features[:, 0] + rng.normal(0.1, 0.2, 200) > 0, 1, -1)
    weights = fit_svm(features, labels, cost=1.0)
    design_matrix = np.column_stack([features, np.ones(200)])
    optimum = np.zeros(6)
    for _ in range(20_000):
        optimum -= 0.002 * (
            optimum
            - 2
            * (labels * np.maximum(1 - labels * (design_matrix @ optimum), 0))
            @ design_matrix
        )
    assert weights == pytest.approx(optimum, abs=0.01)


def test_quality_model_is_accurate_on_held_out_data(held_out, quality_model):
    assert (
        accuracy(
            score_quality(held_out, quality_model),
            "predicted = quality AND predicted = int(score >= 0.5)",
        )
        >= 0.98
    )


def test_computes_statistics_for_short_text(spark):
    (row,) = with_statistics(documents(spark, ["Go go go!\n$5 go"])).collect()
    assert (row.mean_word_length, row.capitals_per_char, row.symbols_per_char) == (
        11 / 5,
        1 / 11,
        1 / 11,
    )
    assert (row.distinct_word_share, row.top_word_share, row.alphabetic_word_share) == (
        4 / 5,
        2 / 5,
        3 / 5,
    )


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    samples = np.random.default_rng(2).uniform(-1, 1, (3_000, 4))
    labels = (samples[:, 0] > 0.2) ^ (samples[:, 2] > -0.3)
    model = fit_trees(
        samples[:2_000],
        labels[:2_000].astype(float),
        BoostingSettings(n_trees=20, depth=3),
    )

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    scores = model.probability(samples[2_000:])
    assert scores == pytest.approx(
        sigmoid(
            [
                model.base_log_odds + sum(traverse(row, n) for n in range(20))
                for row in samples[2_000:]
            ]
        )
    )
    assert ((scores >= 0.5) == labels[2_000:]).mean() >= 0.97


def test_toxicity_model_is_accurate_on_both_classes(held_out, toxicity_model):
    scored_df = score_toxicity(held_out, toxicity_model)
    assert (
        min(
            accuracy(scored_df.filter(f"toxic = {label}"), "predicted = toxic")
            for label in (0, 1)
        )
        >= 0.97
    )


def test_detects_insults_at_end_of_long_text_and_compresses_unseen_variants_better(
    toxicity_model,
):
    clean_text = generate_text(Random(3), 20_000)
    scores = toxicity_model.predict(
        pa.array(["", clean_text, f"{clean_text} {' '.join(INSULTS).upper()}!"])
    )["score"]
    assert (scores >= 0.5).tolist() == [False, False, True]
    savings = (
        toxicity_model.dictionaries.compare(pa.array([f"{INSULTS[0]}es", "thingly"]))
        .sum(axis=1)
        .argmax(axis=1)
    )
    assert savings[0] >= 3 and savings[1] == 0


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, "words", "en", 1),
            (1, "words", None, None),
            (2, None, "en", 0),
            (2, None, "en", 0),
            (3, "", "de", 1),
        ],
    ],
    ids=["empty", "nulls"],
)
def test_models_predict_defaults_without_usable_training_data(spark, rows):
    train_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string, label int"
    ).coalesce(1)
    texts = pa.array(["some words", ""])
    assert list(fit_language_model(train_df).predict(texts)["lang_pred"]) == [
        "und",
        "und",
    ]
    assert (
        not fit_toxicity_model(train_df, train_df, "label")
        .predict(texts)["predicted"]
        .any()
    )
    assert fit_quality_model(train_df, train_df, "label").probability(
        np.ones((1, 17))
    ).tolist() == [0.5]


def test_single_language_model_always_predicts_that_language(spark):
    model = fit_language_model(
        documents(spark, ["some words"]).withColumn("lang", F.lit("en"))
    )
    assert list(model.predict(pa.array(["otras palabras"]))["lang_pred"]) == ["en"]
