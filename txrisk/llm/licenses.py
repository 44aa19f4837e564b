"""Detect license text and license notices in documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import make_list_array, row_sums, safe_ratio
from txrisk.llm.license_texts import TEMPLATES, LicenseTemplate
from txrisk.llm.templates import compile_template, split_normalized_words
from txrisk.llm.text import TextMetrics, with_text_metrics, sanitize_text

_SCHEMA = """n_words bigint, score double,
    matches array<struct<label: string, base: boolean, start_word: bigint, end_word: bigint>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Match every template at every word position in each text, without a shuffle.

    Adds `n_words`, `matches` (the longest match per template and start position, as label, base, start_word
    and exclusive end_word, ordered by start and then template), `labels` (distinct, sorted and
    comma-separated) and `score` (the fraction of words covered by a match). Overlapping matches are included.

    A null or empty text has no words, no matches and score 0. Rows are scanned independently, even duplicates.
    Other columns pass through unchanged, including nulls, unless their names collide with the four output columns.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    automata = [compile_template(template.markup) for template in templates]
    alphabet = sorted(set().union(*(automaton.words for automaton in automata)))
    labels = pa.array([template.label for template in templates])
    is_base = pa.array([t.base for t in templates])

    def scan_batch(texts: pa.StringArray) -> TextMetrics:
        words = split_normalized_words(texts)
        word_codes = np.flatnonzero(pc.is_in(words.vocabulary, pa.array(alphabet)))
        word_to_code = dict(
            zip(
                words.vocabulary.take(word_codes).to_pylist(),
                word_codes.tolist(),
                strict=True,
            )
        )
        match_spans = [
            np.stack(automaton.find(words, word_to_code)) for automaton in automata
        ]
        order = np.argsort(np.hstack(match_spans)[0], kind="stable")
        starts, ends = np.hstack(match_spans)[:, order]
        template_ids = np.repeat(
            np.arange(len(match_spans)), [spans.shape[1] for spans in match_spans]
        )[order]

        offsets = np.searchsorted(starts, words.offsets)
        text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
        covered_until = np.maximum.accumulate(np.append(0, ends))
        newly_covered = covered_until[1:] - np.maximum(covered_until[:-1], starts)
        matches = pa.StructArray.from_arrays(
            [
                labels.take(template_ids),
                is_base.take(template_ids),
                starts - text_starts,
                ends - text_starts,
            ],
            ["label", "base", "start_word", "end_word"],
        )
        score = safe_ratio(row_sums(newly_covered, offsets), words.counts)
        return {
            "n_words": words.counts,
            "score": score,
            "matches": make_list_array(offsets, matches),
        }

    scanned = with_text_metrics(docs, sanitize_text(text_col), scan_batch, _SCHEMA)
    return scanned.drop("labels").withColumn(
        "labels", format_match_labels(F.col("matches"))
    )


def format_match_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")
