"""Repetition-based quality rules using the fraction of a text covered by duplicate lines and word n-grams.

Spam, scraped menus and looping generator output are repetitive, while normal prose is not. The metrics follow
Rae et al., "Scaling language models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    lengths_to_offsets,
    extend_rolling_hash,
    offsets_to_row_indices,
    row_sums,
    mix_hash,
    safe_ratio,
)
from txrisk.llm.text import (
    TokenizedTexts,
    with_text_metrics,
    count_ascii_chars,
    split_words,
    sanitize_text,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet. `max_ngram_share` maps an n-gram size to a maximum fraction of word characters."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_dup_line_share: float = 0.4
    max_dup_line_char_share: float = 0.2
    max_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.4, 5: 0.25, 7: 0.22, 10: 0.2}
    )


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Evaluate the repetition rules on each full text. Words are split on ASCII whitespace, lines on line feeds.

    Adds `n_words`, `word_chars` (code points in words), `n_symbols`, `n_lines` (non-blank), `n_dup_lines`
    (equal to an earlier line), `n_repeat_words` (words in any repeated 5-gram), `dup_line_share`,
    `dup_line_char_share`, one `dup_<n>gram_share` of word characters per n-gram size, `base_failed` (too
    few words, or too many repeated words) and `kept` (all rules pass; thresholds are inclusive).

    Null or empty texts get all-zero metrics and fail. Rows are evaluated independently, including duplicates.
    Columns with the same name as an output column are replaced; all others pass through, including nulls.
    """
    rules = rules or RepetitionRules()
    ngram_sizes = sorted(rules.max_ngram_share)
    thresholds = {
        "dup_line_share": rules.max_dup_line_share,
        "dup_line_char_share": rules.max_dup_line_char_share,
        **{ngram_share_name(n): rules.max_ngram_share[n] for n in ngram_sizes},
    }
    schema = ", ".join(
        [
            *(f"{name} bigint" for name in _COUNTS),
            *(f"{name} double" for name in thresholds),
        ]
    )

    def compute_metrics(texts: pa.StringArray) -> dict[str, np.ndarray]:
        return measure_repetition(texts, split_words(texts), ngram_sizes)

    metrics_df = with_text_metrics(
        docs, sanitize_text(text_col), compute_metrics, schema
    )
    n_words = F.col("n_words")
    fails_base_rules = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_all_rules = ~fails_base_rules
    for name, threshold in thresholds.items():
        passes_all_rules &= F.col(name) <= threshold
    return metrics_df.drop("base_failed", "kept").withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )


def ngram_share_name(ngram_size: int) -> str:
    return f"dup_{ngram_size}gram_share"


def measure_repetition(
    texts: pa.StringArray, words: TokenizedTexts, ngram_sizes: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the metrics used by `apply_repetition_rules` for one batch."""
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    metrics = {
        "n_words": words.counts,
        "word_chars": row_sums(word_lengths, words.offsets),
        "n_symbols": words.total(count_ascii_chars(words.vocabulary, SYMBOLS)),
        **_measure_lines(texts),
    }
    for ngram_size, repeated_positions in _find_repeated_word_positions(
        words, sorted({REPEAT_WINDOW, *ngram_sizes})
    ):
        offsets = np.searchsorted(repeated_positions, words.offsets)
        if ngram_size == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.diff(offsets)
        metrics[ngram_share_name(ngram_size)] = safe_ratio(
            row_sums(word_lengths[repeated_positions], offsets), metrics["word_chars"]
        )
    return metrics


def _find_repeated_word_positions(
    words: TokenizedTexts, ngram_sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """For each of the ascending `ngram_sizes`, yield the positions of words in n-grams repeated within their text.

    The rolling hash is seeded with the text's index and extended one word at a time. An n-gram can repeat only
    if its prefix does, so each size checks only the start positions that were duplicates at the previous size.
    """
    text_indices = offsets_to_row_indices(words.offsets)
    word_hashes = mix_hash(np.arange(len(words.vocabulary)))[words.codes]
    starts = np.arange(len(words.codes))
    remaining_words = words.offsets[1:][text_indices] - starts
    hashes = mix_hash(~np.arange(len(words.counts)))[text_indices]
    prefix_length = 0
    for ngram_size in ngram_sizes:
        in_bounds = remaining_words[starts] >= ngram_size
        starts = starts[in_bounds]
        hashes = hashes[in_bounds]
        for step in range(prefix_length, ngram_size):
            hashes = extend_rolling_hash(hashes, word_hashes[starts + step])
        prefix_length = ngram_size
        is_repeated = _is_duplicate(hashes)
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        in_repeated_ngram = np.zeros(len(words.codes), bool)
        for step in range(ngram_size):
            in_repeated_ngram[starts + step] = True
        yield ngram_size, np.flatnonzero(in_repeated_ngram)


def _is_duplicate(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[adjacent_matches]] = is_repeated[order[adjacent_matches + 1]] = (
        True
    )
    return is_repeated


def _measure_lines(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    offsets = lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    line_lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes] * has_word
    _, first_occurrences = np.unique(
        offsets_to_row_indices(offsets) * len(encoded.dictionary) + codes,
        return_index=True,
    )
    is_dup_line = has_word.copy()
    is_dup_line[first_occurrences] = False
    n_lines = row_sums(has_word, offsets)
    n_dup_lines = row_sums(is_dup_line, offsets)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "dup_line_share": safe_ratio(n_dup_lines, n_lines),
        "dup_line_char_share": safe_ratio(
            row_sums(line_lengths * is_dup_line, offsets),
            row_sums(line_lengths, offsets),
        ),
    }
