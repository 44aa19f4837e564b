"""Test template automata against equivalent regexes, and the built-in templates on typical license notices."""

import re
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_by_id, documents
from txrisk.llm.licenses import scan_licenses
from txrisk.llm.templates import compile_template, split_normalized_words

# The copyright holder is fictional.
BSD = """Copyright (c) 2020 Example Ltd.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met: - Redistributions of source code must retain the above copyright notice, this list of
 * conditions and the following disclaimer. - Redistributions in binary form must reproduce the above copyright notice,
 * this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
 * distribution. {} THIS SOFTWARE IS PROVIDED BY EXAMPLE LTD. AND CONTRIBUTORS ``AS IS''"""
NO_ENDORSEMENT = """3. Neither the name of Example Ltd. nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def random_template(rng, depth=0):
    """Return random template markup and a regex that matches the same sequences of one-letter words."""
    kind = rng.choice(
        ["word", "word", "any", "choice", "optional"][: 5 if depth < 2 else 4]
    )
    if kind == "optional":
        markups, patterns = zip(
            *[random_template(rng, depth + 1) for _ in range(rng.randint(0, 2))],
            ("", ""),
            strict=True,
        )
        return (
            f"<<beginOptional>>{' '.join(markups)}<<endOptional>>",
            f"(?:{''.join(patterns)})?",
        )
    word = rng.choice("abc")
    return {
        "word": (word, word),
        "any": ("<<var;max=3>>", ".{1,3}"),
        "choice": ("<<var;match=a b|c>>", "(?:ab|c)"),
    }[kind]


def test_automata_match_equivalent_regex():
    rng = Random(5)
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 12))) for _ in range(25)]
    words = split_normalized_words(
        pa.array([", ".join(text.upper()) for text in texts])
    )
    word_to_code = {
        word: code for code, word in enumerate(words.vocabulary.to_pylist())
    }
    for _ in range(200):
        parts = [random_template(rng) for _ in range(rng.randint(0, 3))]
        parts.insert(rng.randint(0, len(parts)), ("b", "b"))
        pattern, expected = re.compile("".join(pattern for _, pattern in parts)), {}
        for text, offset in zip(texts, words.offsets, strict=False):
            spans = [
                (start, end)
                for start in range(len(text))
                for end in range(start, len(text) + 1)
            ]
            expected |= {
                offset + start: offset + end
                for start, end in spans
                if pattern.fullmatch(text, start, end)
            }
        starts, ends = compile_template(" ".join(markup for markup, _ in parts)).find(
            words, word_to_code
        )
        assert list(zip(starts, ends, strict=True)) == list(expected.items())


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var;max=2>>",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<b>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        compile_template(markup)


def test_labels_notices_only_when_required_wording_is_intact(spark):
    expected = {
        BSD.format(""): "bsd-2-clause",
        BSD.format(NO_ENDORSEMENT): "bsd-3-clause",
        BSD.format("").replace("are permitted", "are not permitted"): "",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "Released under GPL v2. All rights reserved.": "all-rights-reserved,gpl-2",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "published under a Creative Commons Attribution-ShareAlike 3.0 License": "cc-by-sa",
        "distributed under the terms of the MIT licence": "mit",
        "filler " * 700_000 + "UNDER_THE\nMIT-license": "mit",
        "under the mit licenses, under the mit license, or under the": "",
        "mit license": "",
    }
    assert [
        row.labels
        for row in collect_sorted_by_id(scan_licenses(documents(spark, list(expected))))
    ] == list(expected.values())


def test_matches_include_word_spans_and_score_counts_overlapping_words_once(spark):
    (row,) = scan_licenses(
        documents(spark, ["It is released under the MIT License, they say so"])
    ).collect()
    assert list(map(tuple, row.matches)) == [("mit", False, 2, 7), ("mit", True, 3, 7)]
    assert (row.n_words, row.score) == (10, 0.5)
