"""Two-stage language identification: predict the language family, then the language within it.

Each stage uses voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. Each
SVM specializes in separating one pair, such as French and Spanish, and the second stage only evaluates
the SVMs of the predicted family (Goutte, Léger and Carpuat, "The NRC system for discriminating
similar languages", 2014).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import from_bytes, sigmoid, get_utf8_buffers
from txrisk.llm.frames import column, stratified_sample
from txrisk.llm.text import TextMetrics, with_text_metrics, sanitize_text
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import create_local_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any unlisted label is treated as its own family.
FAMILIES: Mapping[str, Sequence[str]] = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 4
_FIBONACCI_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_LIMITS = {"max_bytes": 1 << 20, "max_rows": 512}

_SVM_COST = 10.0
_MAX_EPOCHS = 2_000
_TOLERANCE = 0.01
# Sigmoid slope for converting an SVM margin to a confidence: a margin of 1 maps to 0.98.
_MARGIN_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of `classes`, in `combinations` order. A positive margin favours the first class."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index (first on ties) and that class's lowest pairwise confidence."""
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(self.classes), len(features)), np.int64)
        min_margins = np.full(votes.shape, np.inf)
        for (i, j), margin in zip(
            combinations(range(len(self.classes)), 2), margins.T, strict=True
        ):
            votes[i] += margin >= 0
            votes[j] += margin < 0
            min_margins[i], min_margins[j] = np.minimum(
                min_margins[i], margin
            ), np.minimum(min_margins[j], -margin)
        predicted = votes.argmax(axis=0)
        return predicted, sigmoid(
            _MARGIN_SLOPE * min_margins[predicted, np.arange(len(features))]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical model with a family classifier and one language classifier per family."""

    between_families: OneVsOneClassifier
    within_families: Sequence[OneVsOneClassifier]

    def predict(self, texts: pa.StringArray) -> TextMetrics:
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within_families:
            features = _extract_features(texts)
            has_letter = _has_letter(texts)
            family_pred, family_confidence = self.between_families.decide(features)
            for family_index, classifier in enumerate(self.within_families):
                rows = np.flatnonzero((family_pred == family_index) & has_letter)
                language_pred, confidence = classifier.decide(features[rows])
                families[rows] = self.between_families.classes[family_index]
                languages[rows] = np.array(classifier.classes, object)[language_pred]
                scores[rows] = family_confidence[rows] * confidence
        return {"lang_pred": languages, "score": scores, "family_pred": families}


def fit_language_model(
    docs: DataFrame,
    label_col: str = "lang",
    sample_per_language: int = 1_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Fit all SVMs in parallel, one task each, on at most `sample_per_language` documents per label.

    Rows with a null id, a null label or no letters are excluded from training. The id is only used for sampling.
    """
    sample = stratified_sample(
        docs,
        docs,
        column(label_col).cast("string"),
        sample_per_language,
        id_col,
        text_col,
    )
    featurized = with_text_metrics(
        sample,
        sanitize_text("text"),
        _extract_serialized_features,
        "features binary, has_letter boolean",
        **_SLICE_LIMITS,
    )
    examples = materialize(
        featurized.filter("has_letter").select(
            F.xxhash64("id").alias("turn"), "label", "features"
        )
    )

    language_to_family = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in sorted(examples.select("label").distinct().collect()):
        languages_by_family.setdefault(
            language_to_family.get(language, language), []
        ).append(language)
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    class_pairs = [
        pair for class_map in class_maps for pair in combinations(class_map.values(), 2)
    ]

    svm_weights = iter(_fit_pairwise_svms(examples, class_pairs, sample_per_language))
    classifiers = []
    for class_map in class_maps:
        weights = [next(svm_weights) for _ in combinations(class_map, 2)]
        classifiers.append(
            OneVsOneClassifier(
                list(class_map), np.reshape(weights, (-1, _N_FEATURES + 1))
            )
        )
    return LanguageModel(classifiers[0], classifiers[1:])


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1, the product of both stages' confidences) and `family_pred` to every row.

    Texts are never truncated. Null texts and texts with no letters get `und` with score 0, as do all texts
    if the model had no training data. Ties go to the class whose first language sorts first. Identical texts
    get identical predictions. Other columns pass through unchanged, including nulls, unless their names
    collide with the three output columns.
    """
    schema = "lang_pred string, score double, family_pred string"
    return with_text_metrics(
        docs, sanitize_text(text_col), model.predict, schema, **_SLICE_LIMITS
    )


def _fit_pairwise_svms(
    examples: DataFrame,
    class_pairs: Sequence[tuple[list[str], list[str]]],
    samples_per_class: int,
) -> list[np.ndarray]:
    """Return the fitted SVM weights for each class pair, splitting `samples_per_class` across a class's languages."""
    assignment_rows = [
        (svm_id, language, sign, max(samples_per_class // len(languages), 1))
        for svm_id, pair in enumerate(class_pairs)
        for languages, sign in zip(pair, (1, -1), strict=True)
        for language in languages
    ]
    assignments = create_local_dataframe(
        examples.sparkSession,
        assignment_rows,
        "machine int, label string, sign int, quota int",
    )

    def fit_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("turn", "ascending"), ("label", "ascending")])
        features = (
            get_utf8_buffers(rows["features"].combine_chunks())[0]
            .view(np.float16)
            .reshape(-1, _N_FEATURES)
        )
        weights = fit_svm(features.astype(np.float32), rows["sign"].to_numpy())
        return pa.table(
            {
                "machine": rows["machine"][:1],
                "weights": pa.array([weights], pa.list_(pa.float64())),
            }
        )

    ranked = examples.withColumn(
        "turn", F.expr("row_number() OVER (PARTITION BY label ORDER BY turn)")
    )
    training_data = ranked.join(F.broadcast(assignments), "label").filter(
        "turn <= quota"
    )
    fitted = training_data.groupBy("machine").applyInArrow(
        fit_group, "machine int, weights array<double>"
    )
    return [np.array(weights) for _, weights in sorted(fitted.collect())]


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = _SVM_COST
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and return its weights followed by the bias.

    Runs dual coordinate descent (Hsieh et al., 2008) until every example's optimality violation is below tolerance.
    """
    weights, bias = np.zeros(features.shape[1]), 0.0
    multipliers = np.zeros(len(labels))
    ridge = 0.5 / cost
    curvature = np.einsum("ij,ij->i", features, features) + 1 + ridge
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(labels)):
            gradient = (
                labels[row] * (features[row] @ weights + bias)
                - 1
                + ridge * multipliers[row]
            )
            if step := max(-gradient / curvature[row], -multipliers[row]):
                multipliers[row] += step
                weights += step * labels[row] * features[row]
                bias += step * labels[row]
                max_violation = max(max_violation, abs(step) * curvature[row])
        if max_violation < _TOLERANCE:
            return np.append(weights, bias)
    raise RuntimeError(
        f"a support vector machine did not converge in {_MAX_EPOCHS} epochs"
    )


def _has_letter(texts: pa.StringArray) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, r"\pL"))


def _extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return unit vectors of the square-rooted relative frequencies of hashed byte n-grams (n = 2 to 4).

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    symbols = np.where(is_letter, data, ord(" "))[keep_mask].astype(np.uint32)
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    row_offsets = np.repeat(np.arange(len(texts)) * _N_FEATURES, lengths)

    counts = np.zeros(len(texts) * _N_FEATURES)
    ngrams = symbols
    for _ in range(1, _LONGEST_NGRAM):
        prefixes = np.roll(ngrams, 1)
        prefixes[starts] = 0
        ngrams = prefixes << 8 | symbols
        counts += np.bincount(
            row_offsets + (ngrams * _FIBONACCI_MULTIPLIER >> 32 - _FEATURE_BITS),
            None,
            len(counts),
        )
    counts = counts.reshape(len(texts), _N_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _extract_serialized_features(texts: pa.StringArray) -> TextMetrics:
    features = _extract_features(texts).astype(np.float16)
    offsets = np.arange(len(texts) + 1) * features.strides[0]
    return {
        "features": from_bytes(features, offsets, pa.binary()),
        "has_letter": _has_letter(texts),
    }
