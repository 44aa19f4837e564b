"""Toxicity scoring by compression distance: toxic text compresses better with a toxic dictionary than a non-toxic one.

A toxic document is mostly non-toxic text, so compressing whole documents separates the classes poorly. Text
is therefore compressed in single-word windows, and the toxic dictionary is trained only on windows that are
enriched in toxic documents. A window is flagged when the bytes saved by that dictionary reach a calibrated
threshold, and a logistic regression converts a text's flag counts into a score. The thresholds and the
regression are fitted on out-of-fold compression results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    make_list_array,
    extend_rolling_hash,
    offsets_to_row_indices,
    run_offsets,
    sigmoid,
)
from txrisk.llm.frames import column, stratified_sample
from txrisk.llm.text import (
    TextMetrics,
    with_text_metrics,
    split_normalized_words,
    slices,
    sanitize_text,
)
from txrisk.sources.scratch import materialize

# Also the index of the dictionary pair trained on all folds.
_N_FOLDS = 3
_WINDOWS_PER_DICTIONARY = 40_000
# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a window to enter the toxic dictionary.
_MIN_ENRICHMENT, _MIN_EVIDENCE = 10, 6.0
# Toxic to non-toxic likelihood ratio for each of the three flag levels.
_FLAG_LIKELIHOOD_RATIOS = (2, 8, 32)
# Number of one-byte histogram bins for compressed length and savings. Out-of-range values are clipped.
_GRID_SIZE = 16
# Zstandard does not search for matches in the last bytes of its input, so every window is padded.
_PADDING = bytes(32)
_MAX_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and non-toxic (`ordinary`) Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def compare(self, texts: pa.StringArray) -> np.ndarray:
        """Return a 2D histogram of each text's distinct windows, by toxic-dictionary compressed length and bytes saved."""
        words = split_normalized_words(pc.utf8_lower(texts))
        windows = [
            b" %b %b" % (word, _PADDING)
            for word in words.vocabulary.cast(pa.binary()).to_numpy(False)
        ]
        toxic_lengths = _compressed_lengths(self.toxic, windows)
        ordinary_lengths = _compressed_lengths(self.ordinary, windows)
        bins = np.clip(toxic_lengths, 0, _GRID_SIZE - 1) * _GRID_SIZE + np.clip(
            ordinary_lengths - toxic_lengths, 0, _GRID_SIZE - 1
        )
        occurrences = np.sort(
            offsets_to_row_indices(words.offsets) * len(windows) + words.codes
        )
        text_idx, window_idx = np.divmod(
            occurrences[run_offsets(occurrences)[:-1]], len(windows)
        )
        return np.bincount(
            text_idx * _GRID_SIZE**2 + bins[window_idx],
            None,
            len(texts) * _GRID_SIZE**2,
        ).reshape(-1, _GRID_SIZE, _GRID_SIZE)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. `min_savings` holds the bytes-saved threshold per flag level and compressed length."""

    dictionaries: CompressionDictionaries
    min_savings: np.ndarray
    curve: np.ndarray

    def predict(self, texts: pa.StringArray) -> TextMetrics:
        scores = sigmoid(
            _build_flag_features(self.dictionaries.compare(texts), self.min_savings)
            @ self.curve
        )
        return {"score": scores, "predicted": scores >= 0.5}


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_per_class: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on up to `sample_per_class` documents per class (label 1 versus any other label).

    Null ids, null labels and labels with no matching document are ignored, and texts are deduplicated. If
    there are no toxic examples, the model never predicts toxic.
    """
    sampled_df = stratified_sample(
        docs,
        labels,
        column(label_col).cast("double") == 1,
        sample_per_class,
        id_col,
        text_col,
    )
    deduped_df = sampled_df.select(
        "label", sanitize_text("text").alias("text")
    ).distinct()
    train_df = materialize(
        deduped_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)))
    )
    dictionaries = _train_dictionaries(train_df)

    def compute_fold_histograms(fold: int) -> DataFrame:
        fold_dictionaries = dictionaries[fold]

        def compute_histograms(texts: pa.StringArray) -> TextMetrics:
            return {
                "grid": make_list_array(
                    np.arange(len(texts) + 1) * _GRID_SIZE**2,
                    fold_dictionaries.compare(texts).ravel(),
                )
            }

        return with_text_metrics(
            train_df.filter(F.col("fold") == fold),
            F.col("text"),
            compute_histograms,
            "grid array<int>",
        )

    out_of_fold = (
        reduce(DataFrame.union, map(compute_fold_histograms, range(_N_FOLDS)))
        .select("label", "grid")
        .toArrow()
    )
    histograms = (
        pc.list_flatten(out_of_fold["grid"])
        .to_numpy()
        .reshape(-1, _GRID_SIZE, _GRID_SIZE)
    )
    is_toxic = out_of_fold["label"].to_numpy()
    min_savings = _calibrate_thresholds(
        histograms[is_toxic].sum(axis=0), histograms[~is_toxic].sum(axis=0)
    )
    return ToxicityModel(
        dictionaries[_N_FOLDS],
        min_savings,
        _fit_logistic_regression(
            _build_flag_features(histograms, min_savings), is_toxic
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1, higher is more likely toxic) and `predicted` (1 if score >= 0.5) to every row.

    Texts are never truncated. A null or empty text has no windows and gets the same low score as any
    unflagged text. Identical texts get identical scores. Other columns pass through unchanged, including
    nulls, unless they are named `score` or `predicted`.
    """
    return with_text_metrics(
        docs,
        sanitize_text(text_col),
        model.predict,
        "score double, predicted int",
        _MAX_BATCH_BYTES,
    )


def _train_dictionaries(train_df: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by one pair on the full sample.

    Windows are deduplicated by their neighbouring words, so near-duplicates and repeated text do not inflate counts.
    """
    contexts_df = train_df.mapInArrow(
        _extract_window_contexts,
        "window string, context bigint, label boolean, fold bigint",
    )
    deduped_df = contexts_df.groupBy("window", "context", "label").agg(
        F.min("fold").alias("first"), F.max("fold").alias("last")
    )

    def count_excluding_fold(fold: int) -> Column:
        in_other_fold = (F.col("first") != fold) | (F.col("last") != fold)
        toxic_count = F.count_if(in_other_fold & F.col("label"))
        ordinary_count = F.count_if(in_other_fold & ~F.col("label"))
        return F.struct(
            F.lit(fold).alias("pair"),
            toxic_count.alias("toxic"),
            ordinary_count.alias("ordinary"),
        )

    per_window_df = deduped_df.groupBy("window").agg(
        F.array(*map(count_excluding_fold, range(_N_FOLDS + 1))).alias("pairs")
    )
    counts_df = materialize(per_window_df).select("window", F.inline("pairs"))
    totals = {
        pair: sums
        for pair, *sums in counts_df.groupBy("pair").sum("toxic", "ordinary").collect()
    }
    return [
        _select_windows(counts_df.filter(F.col("pair") == n), *totals.get(n, (0, 0)))
        for n in range(_N_FOLDS + 1)
    ]


def _select_windows(
    counts_df: DataFrame, n_toxic: int, n_ordinary: int
) -> CompressionDictionaries:
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    toxic_prior = (n_toxic + 1) / (n_toxic + n_ordinary + 2)

    def log_likelihood_term(count: Column, prior: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + ordinary) / prior)
        ).otherwise(0.0)

    def build_dictionary(windows_df: DataFrame, rank_by: Column) -> bytes:
        """Concatenate the top-ranked windows with the best last, where back-references are cheapest to encode."""
        top_windows = (
            windows_df.orderBy(rank_by.desc(), "window")
            .limit(_WINDOWS_PER_DICTIONARY)
            .select("window")
            .toArrow()
        )
        return " ".join(
            ["", *reversed(top_windows["window"].to_pylist()), "\x01" * len(_PADDING)]
        ).encode()

    llr = log_likelihood_term(toxic, toxic_prior) + log_likelihood_term(
        ordinary, 1 - toxic_prior
    )
    is_enriched = (
        toxic / toxic_prior >= _MIN_ENRICHMENT * ordinary / (1 - toxic_prior)
    ) & (llr >= _MIN_EVIDENCE)
    is_ordinary = ~is_enriched & (ordinary > 0)
    return CompressionDictionaries(
        build_dictionary(counts_df.filter(is_enriched), llr),
        build_dictionary(counts_df.filter(is_ordinary), ordinary),
    )


def _extract_window_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window, with a hash of the preceding and following words."""
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        for row_slice in slices(texts):
            words = split_normalized_words(pc.utf8_lower(texts[row_slice]))
            text_idx = offsets_to_row_indices(words.offsets)
            hashes = words.hashes()
            prev_hashes, next_hashes = np.zeros((2, len(hashes)), np.uint64)
            same_text = text_idx[1:] == text_idx[:-1]
            prev_hashes[1:], next_hashes[:-1] = (
                hashes[:-1] * same_text,
                hashes[1:] * same_text,
            )
            yield pa.record_batch(
                {
                    "window": words.vocabulary.take(words.codes),
                    "context": extend_rolling_hash(prev_hashes, next_hashes).view(
                        np.int64
                    ),
                    "label": batch["label"][row_slice].take(text_idx),
                    "fold": batch["fold"][row_slice].take(text_idx),
                }
            )


def _compressed_lengths(dictionary_content: bytes, windows: list[bytes]) -> np.ndarray:
    """Return each window's compressed size minus that of a padding-only frame. Both dictionaries use the same parameters."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=6,
        hash_log=18,
        chain_log=18,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows)) - len(
        compress(_PADDING)
    )


def _calibrate_thresholds(
    toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    """Return the bytes-saved threshold per flag level and compressed length that meets the level's likelihood ratio."""
    size_ratio = (toxic_counts.sum() + 1) / (ordinary_counts.sum() + 1)
    false_positive_cost = size_ratio * np.reshape(_FLAG_LIKELIHOOD_RATIOS, (-1, 1, 1))
    net_gain = np.flip(
        np.flip(toxic_counts - false_positive_cost * ordinary_counts, axis=2).cumsum(
            axis=2
        ),
        axis=2,
    )[:, :, 1:]
    # Require a margin: the gain must stay positive with one more false positive and three fewer true positives.
    return np.where(
        (net_gain > false_positive_cost + 3).any(axis=2),
        net_gain.argmax(axis=2) + 1,
        _GRID_SIZE,
    )


def _build_flag_features(histograms: np.ndarray, min_savings: np.ndarray) -> np.ndarray:
    """Build each text's features: an intercept and, per flag level, log1p of the flag count and rate per 200 windows."""
    flag_counts = np.einsum(
        "tls,kls->tk", histograms, np.arange(_GRID_SIZE) >= min_savings[:, :, None]
    )
    flag_rates = 200 * flag_counts / (histograms.sum(axis=(1, 2))[:, None] + 20)
    return np.column_stack(
        [np.ones(len(histograms)), np.log1p(flag_counts), np.log1p(flag_rates)]
    )


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray, penalty: float = 0.1, n_steps: int = 40
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method. A synthetic unflagged negative makes non-toxic the default."""
    features = np.vstack([features, np.eye(1, features.shape[1])])
    is_toxic = np.append(is_toxic, False)
    coefficients = np.zeros(features.shape[1])
    for _ in range(n_steps):
        scores = sigmoid(features @ coefficients)
        hessian = (features.T * scores * (1 - scores)) @ features + penalty * np.eye(
            len(coefficients)
        )
        coefficients -= np.linalg.solve(
            hessian, features.T @ (scores - is_toxic) + penalty * coefficients
        )
    return coefficients
