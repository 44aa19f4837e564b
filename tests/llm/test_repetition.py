"""Test repetition metrics against a pure-Python reference that counts word n-grams."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import edge_case_texts, collect_sorted_by_id, documents
from txrisk.llm.repetition import RepetitionRules, apply_repetition_rules


def reference_repetition_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]

    def repeated_positions(n):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        return {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(n)
        }

    n_chars = sum(map(len, words))
    line_chars = sum(map(len, lines))
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions(5)),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions(5)) > 20 * len(words),
        "dup_line_char_share": (line_chars - sum(map(len, set(lines))))
        / max(line_chars, 1),
        **{
            f"dup_{n}gram_share": sum(len(words[i]) for i in repeated_positions(n))
            / max(n_chars, 1)
            for n in (3, 5, 7, 10)
        },
    }


def test_metrics_match_reference(spark):
    rng = Random(4)
    fragments = ["a ", "a ", "b\n", "é#\t", "a\r\n", " \n", "漢< > "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 7)], k=rng.randint(0, 90)))
        for _ in range(400)
    ]
    texts += edge_case_texts()
    for text, row in zip(
        texts,
        collect_sorted_by_id(apply_repetition_rules(documents(spark, texts))),
        strict=True,
    ):
        expected = reference_repetition_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert not (row.kept and row.base_failed)


def test_thresholds_are_inclusive_and_duplicate_lines_alone_cause_rejection(spark):
    def unique_words(n_words):
        return " ".join(f"w{i:02}" for i in range(n_words))

    phrase = "aaa bbb ccc ddd eee"
    texts = [
        unique_words(9),
        unique_words(10),
        f"{phrase} {unique_words(40)} {phrase}",
        f"{phrase} {unique_words(39)} {phrase}",
    ]
    texts.append("".join(f"subscribe-to-our-newsletter\nitem{i}\n" for i in range(10)))
    results = collect_sorted_by_id(apply_repetition_rules(documents(spark, texts)))
    assert [row.base_failed for row in results] == [True, False, False, True, False]
    assert [row.kept for row in results] == [False, True, True, False, False]
    strict_rules = RepetitionRules(max_ngram_share={2: 0.1})
    assert [
        row.kept
        for row in collect_sorted_by_id(
            apply_repetition_rules(documents(spark, texts[1:3]), strict_rules)
        )
    ] == [True, False]
