"""Byte-pair encoding of a batch of words in a single depth-first trie traversal.

The encoding of a prefix is the encoding of a shorter prefix plus one token. Each trie node therefore only
needs its last token as state. That token is derived from the states of the node's ancestors, so a prefix
shared by many words is encoded only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.arrays import make_list_array, lengths_to_offsets, get_utf8_buffers

# A symbol is a byte value, with this offset added for the last byte of a word.
END_OF_WORD = 256

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 300_000


class Trie(NamedTuple):
    """Trie nodes in depth-first order, with their zero-based depths. Each word ends in its own leaf."""

    depths: np.ndarray
    symbols: np.ndarray
    word_of_leaf: np.ndarray


def build_trie(words: pa.StringArray) -> Trie:
    """Build a trie from distinct, non-empty words.

    Words are inserted in sorted order, each adding the nodes after its common prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    data, offsets = get_utf8_buffers(words.take(order))
    lengths = np.diff(offsets)
    positions = np.arange(len(data))
    symbols = data.astype(np.int16)
    symbols[offsets[1:] - 1] += END_OF_WORD
    depths = positions - np.repeat(offsets[:-1], lengths)
    previous_length = np.repeat(np.append(0, lengths)[:-1], lengths)
    n_mismatches = lengths_to_offsets(
        (depths >= previous_length) | (symbols != symbols[positions - previous_length])
    )
    is_new = n_mismatches[1:] > n_mismatches[positions - depths]
    return Trie(depths[is_new], symbols[is_new], order)


class MergeRules(dict):
    """BPE merge rules, as a memoized mapping from `last_token * n_tokens + token` to the merged token.

    `token` directly follows a prefix whose encoding ends in `last_token`. Recursively following the right parts
    of `last_token` gives each token that ended the prefix during merging. `token` merges with the earliest one
    whose rule applies before that token is merged to its left. If there is none, the result is `_NO_TOKEN`.
    """

    def __init__(self, n_tokens: int, symbol_tokens: Sequence[int], merges: np.ndarray):
        """Index `merges`, which has one (left, right, merged) row per rank."""
        self.n_tokens = n_tokens
        self.symbol_tokens = np.asarray(symbol_tokens)
        self.lengths = [1] * n_tokens
        self.ranks = [-1] * n_tokens
        self.right_parts = [_NO_TOKEN] * n_tokens
        self.merged = {}
        for rank, (left, right, merged) in enumerate(merges.tolist()):
            self.merged[left * n_tokens + right] = merged
            self.lengths[merged] = self.lengths[left] + self.lengths[right]
            self.ranks[merged], self.right_parts[merged] = rank, right

    def __missing__(self, pair_key: int) -> int:
        left_token, token = divmod(pair_key, self.n_tokens)
        result, rank_limit = _NO_TOKEN, len(self.ranks)
        while left_token != _NO_TOKEN:
            merged = self.merged.get(left_token * self.n_tokens + token)
            if merged is not None and self.ranks[merged] < rank_limit:
                result = merged
            left_token, rank_limit = (
                self.right_parts[left_token],
                self.ranks[left_token],
            )
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = result
        return result


def encode_words(words: pa.StringArray, rules: MergeRules) -> pa.ListArray:
    """Return the token ids for each word. Words must be distinct and non-empty."""
    trie = build_trie(words)
    n_tokens, lengths = rules.n_tokens, rules.lengths
    # Last token of each prefix on the path to the current node, indexed by prefix length.
    last_token = [_NO_TOKEN] * (int(trie.depths.max(initial=0)) + 2)
    reversed_ids, offsets = [], [0]
    nodes = (
        trie.depths.tolist(),
        rules.symbol_tokens[trie.symbols].tolist(),
        (trie.symbols >= END_OF_WORD).tolist(),
    )
    for depth, token, is_leaf in zip(*nodes, strict=True):
        start = depth
        while (
            start
            and (merged := rules[last_token[start] * n_tokens + token]) != _NO_TOKEN
        ):
            token, start = merged, depth + 1 - lengths[merged]
        last_token[depth + 1] = token
        if is_leaf:
            reversed_ids.append(token)
            while start:
                reversed_ids.append(last_token[start])
                start -= lengths[last_token[start]]
            offsets.append(len(reversed_ids))

    # Reversing the whole list restores the token order within each word but reverses the leaf order.
    ids_by_leaf = make_list_array(
        len(reversed_ids) - np.array(offsets[::-1]),
        np.array(reversed_ids[::-1], np.uint32),
    )
    return ids_by_leaf.take(np.argsort(trie.word_of_leaf[::-1]))
