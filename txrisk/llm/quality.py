"""Document quality classifier using gradient-boosted trees over language-agnostic text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txrisk.llm.arrays import offsets_to_row_indices, run_offsets, safe_ratio
from txrisk.llm.boosting import BoostingSettings, FlatTrees, fit_trees
from txrisk.llm.frames import column, stratified_sample
from txrisk.llm.repetition import measure_repetition
from txrisk.llm.text import (
    TextMetrics,
    TokenizedTexts,
    with_text_metrics,
    count_ascii_chars,
    split_words,
    sanitize_text,
)

STATISTICS = (
    "log_words",
    "mean_word_length",
    "log_words_per_line",
    "symbols_per_char",
    "punctuation_per_char",
    "digits_per_char",
    "capitals_per_char",
    "sentence_ends_per_word",
    "alphabetic_word_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "dup_line_share",
    "dup_line_char_share",
    "dup_2gram_share",
    "dup_5gram_share",
    "dup_10gram_share",
)
_SHORT_WORD_CHARS = 3


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    sample_per_class: int = 20_000,
    settings: BoostingSettings | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> FlatTrees:
    """Train a binary classifier (label 1 vs. the rest) on at most `sample_per_class` documents per class.

    Features are computed on the executors, so the sampled texts are never collected. Null ids, null labels
    and labels without a matching document are ignored. With no labelled rows, every score is 0.5.
    """
    sample_df = stratified_sample(
        docs,
        labels,
        column(label_col).cast("double") == 1,
        sample_per_class,
        id_col,
        text_col,
    )
    training_table = (
        with_statistics(sample_df)
        .drop("text")
        .toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
    )
    features = np.column_stack([training_table[name].to_numpy() for name in STATISTICS])
    return fit_trees(
        features,
        training_table["label"].to_numpy().astype(np.float64),
        settings or BoostingSettings(),
    )


def score_quality(
    docs: DataFrame, model: FlatTrees, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 if the score is at least 0.5) to every row.

    Texts are never truncated; null or empty texts are scored on all-zero features. Identical texts get
    identical scores. Existing `score` and `predicted` columns are replaced, and all other columns pass
    through unchanged, including nulls.
    """

    def score_batch(texts: pa.StringArray) -> TextMetrics:
        statistics = _compute_statistics(texts)
        scores = model.probability(
            np.column_stack([statistics[name] for name in STATISTICS])
        )
        return {"score": scores, "predicted": scores >= 0.5}

    return with_text_metrics(
        docs, sanitize_text(text_col), score_batch, "score double, predicted int"
    )


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add one model feature column for each entry in `STATISTICS`."""
    return with_text_metrics(
        docs,
        sanitize_text(text_col),
        _compute_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
    )


def _compute_statistics(texts: pa.StringArray) -> TextMetrics:
    words = split_words(texts)
    repetition = measure_repetition(texts, words, (2, 5, 10))
    n_words = words.counts
    n_chars = repetition["word_chars"]
    n_distinct, top_word_counts = _word_frequencies(words)
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_CHARS

    def count_chars(characters: str) -> np.ndarray:
        return words.total(count_ascii_chars(words.vocabulary, characters.encode()))

    return repetition | {
        "log_words": np.log1p(n_words),
        "mean_word_length": safe_ratio(n_chars, n_words),
        "log_words_per_line": np.log1p(safe_ratio(n_words, repetition["n_lines"])),
        "symbols_per_char": safe_ratio(repetition["n_symbols"], n_chars),
        "punctuation_per_char": safe_ratio(count_chars(string.punctuation), n_chars),
        "digits_per_char": safe_ratio(count_chars(string.digits), n_chars),
        "capitals_per_char": safe_ratio(count_chars(string.ascii_uppercase), n_chars),
        "sentence_ends_per_word": safe_ratio(count_chars(".!?"), n_words),
        "alphabetic_word_share": safe_ratio(
            words.total(pc.utf8_is_alpha(words.vocabulary)), n_words
        ),
        "short_word_share": safe_ratio(words.total(is_short), n_words),
        "distinct_word_share": safe_ratio(n_distinct, n_words),
        "top_word_share": safe_ratio(top_word_counts, n_words),
    }


def _word_frequencies(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word count and the count of its most frequent word."""
    word_run_offsets = run_offsets(
        np.sort(
            offsets_to_row_indices(words.offsets) * len(words.vocabulary) + words.codes
        )
    )
    text_offsets = np.searchsorted(word_run_offsets, words.offsets)
    top_word_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        top_word_counts, offsets_to_row_indices(text_offsets), np.diff(word_run_offsets)
    )
    return np.diff(text_offsets), top_word_counts
