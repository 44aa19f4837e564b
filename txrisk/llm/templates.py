"""Compile license templates with optional and replaceable regions into word-level finite automata.

The markup follows SPDX license templates, with a word count or alternatives in place of a regular expression:

    <<beginOptional>> ... <<endOptional>>     optional region; may be nested
    <<var;max=8>>                             any 1 to 8 words, such as a copyright holder
    <<var;match=license|licence>>             one of the listed alternatives

All other text is mandatory and must match word for word. Case and ASCII punctuation are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txrisk.llm.text import TokenizedTexts, split_normalized_words

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)

# Labels for epsilon and wildcard transitions; neither can collide with a real word.
NOTHING, ANY_WORD = "", "*"


class Edge(NamedTuple):
    source: int
    reads: str
    target: int


@dataclass(frozen=True)
class Automaton:
    """An NFA with start state 0 and final state `accepting`. Every edge leads to a higher-numbered state."""

    edges: tuple[Edge, ...]
    accepting: int

    @property
    def words(self) -> set[str]:
        return {edge.reads for edge in self.edges} - {NOTHING, ANY_WORD}

    def find(
        self, words: TokenizedTexts, word_to_code: Mapping[str, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every match start position in `words.codes` and the end of the longest match from each.

        Partial matches advance together, stored per state as a 2-by-n array of start and current positions.
        States in the start state's epsilon closure are active at every position, so they are only tracked as a set.
        """
        start_closure = {0}
        matches_by_state: dict[int, np.ndarray] = {}
        for source, label, target in self.edges:
            target_matches = (
                [matches_by_state[target]] if target in matches_by_state else []
            )
            if source in start_closure and label == NOTHING:
                start_closure.add(target)
            elif source in start_closure and (
                label == ANY_WORD or label in word_to_code
            ):
                starts = np.flatnonzero(
                    words.codes >= 0
                    if label == ANY_WORD
                    else words.codes == word_to_code[label]
                )
                target_matches.append(np.stack([starts, starts + 1]))
            if source in matches_by_state:
                target_matches.append(
                    _advance_matches(
                        matches_by_state[source], label, words, word_to_code
                    )
                )
            if target_matches := [
                matches for matches in target_matches if matches.size
            ]:
                matches_by_state[target] = (
                    target_matches[0]
                    if len(target_matches) == 1
                    else np.unique(np.hstack(target_matches), axis=1)
                )
        accepted = np.unique(
            matches_by_state.get(self.accepting, np.empty((2, 0), np.int64)), axis=1
        )
        starts, ends = accepted[:, np.diff(accepted[0], append=-1) != 0]
        return starts, ends


def compile_template(markup: str) -> Automaton:
    """Compile markup into an NFA. Raise `ValueError` for an unknown tag, an unbalanced region or no mandatory text."""
    edges: list[Edge] = []
    open_regions: list[int] = []
    last_state, has_mandatory_word = 0, False

    def add_path(source: int, labels: list[str]) -> int:
        nonlocal last_state
        for label in labels:
            last_state += 1
            edges.append(Edge(source, label, last_state))
            source = last_state
        return source

    def merge_branches(end_states: list[int]) -> None:
        edges.extend(
            Edge(state, NOTHING, last_state + 1)
            for state in end_states
            if state != last_state
        )
        add_path(last_state, [NOTHING])

    for index, part in enumerate(_TAG.split(markup)):
        if index % 2 == 0:
            add_path(last_state, _tokenize(part))
            has_mandatory_word |= bool(_tokenize(part)) and not open_regions
        elif part == "beginOptional":
            open_regions.append(last_state)
        elif part == "endOptional" and open_regions:
            merge_branches([open_regions.pop()])
        elif max_words_match := re.fullmatch(r"var;max=([1-9][0-9]*)", part):
            merge_branches(
                [
                    add_path(last_state, [ANY_WORD])
                    for _ in range(int(max_words_match[1]))
                ]
            )
        elif part.startswith("var;match="):
            branch_state = last_state
            merge_branches(
                [
                    add_path(branch_state, _tokenize(alternative))
                    for alternative in part.removeprefix("var;match=").split("|")
                ]
            )
        else:
            raise ValueError(f"unexpected tag <<{part}>>")
    if open_regions or not has_mandatory_word:
        raise ValueError(
            "a template needs mandatory wording and an end to each optional region"
        )
    return Automaton(tuple(sorted(edges)), last_state)


def _tokenize(text: str) -> list[str]:
    words = split_normalized_words(pa.array([text]))
    return words.vocabulary.take(words.codes).to_pylist()


def _advance_matches(
    partial_matches: np.ndarray,
    label: str,
    words: TokenizedTexts,
    word_to_code: Mapping[str, int],
) -> np.ndarray:
    """Advance partial matches along an edge, dropping those that fail its label or would cross a text boundary."""
    if label == NOTHING:
        return partial_matches
    text_ends = words.offsets[
        np.searchsorted(words.offsets, partial_matches[0], "right")
    ]
    partial_matches = partial_matches[:, partial_matches[1] < text_ends]
    if label != ANY_WORD:
        partial_matches = partial_matches[
            :, words.codes[partial_matches[1]] == word_to_code.get(label, -1)
        ]
    return partial_matches + [[0], [1]]
