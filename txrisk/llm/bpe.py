"""Encode and decode a corpus with a BPE vocabulary, producing the same token ids as the `tokenizers` library.

The words in each batch are deduplicated and encoded by `txrisk.llm.bpe_trie`, then Arrow gathers the ids for
each text. Ids are stored in the format that training jobs read: little-endian unsigned 32-bit integers in a
binary column.
"""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import from_bytes, make_list_array, get_utf8_buffers
from txrisk.llm.bpe_trie import MergeRules, encode_words
from txrisk.llm.frames import column
from txrisk.llm.text import (
    TextMetrics,
    TokenizedTexts,
    with_text_metrics,
    split_words,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
# Larger batches contain more repeated words, so they benefit more from deduplication.
BATCH_BYTES = 4 << 20

# Normalizers and pre-tokenizers required in a tokenizer config with an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches all but the Latin, Cyrillic and punctuation characters that normalize identically across Unicode versions.
_UNUSUAL_CHARACTER_PATTERN = (
    r"[^\x21-\x7e\x{a1}-\x{12f}\x{131}-\x{17f}\x{400}-\x{45f}\x{2010}-\x{2027}]"
)

# Pre-tokenizer required in a lossless tokenizer config, and its split pattern.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Possible final UTF-8 bytes of a whitespace character. U+3000 is the highest whitespace code point.
_WHITE_SPACE_ENDINGS = sorted(
    {char.encode()[-1] for char in filter(str.isspace, map(chr, range(0x3001)))}
)


@dataclass(frozen=True)
class Vocabulary(ABC):
    """Tokens and merges of a byte-level BPE vocabulary. Subclasses differ in how they pre-tokenize text."""

    spellings: pa.StringArray
    symbol_tokens: list[int]
    merges: np.ndarray
    special_ids: dict[str, int]

    KIND: ClassVar[str]

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a `tokenizers` JSON file. Raise `ValueError` for an unsupported config to avoid incorrect encoding."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        has_options = any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        if has_options or not cls._is_declared_by(config):
            raise ValueError(f"{path} is not {cls.KIND}")
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = model["vocab"] | special_ids
        merges = np.array(
            [
                (ids[left], ids[right], ids[left + right])
                for left, right in model["merges"]
            ],
            np.int32,
        )
        _validate_merge_order(merges, len(ids))
        symbols = [
            char + suffix
            for suffix in ("", model["end_of_word_suffix"] or "")
            for char in _bytes_to_unicode()
        ]
        return cls(
            pa.array(sorted(ids, key=ids.get)),
            [ids[symbol] for symbol in symbols],
            merges,
            special_ids,
        )

    @abstractmethod
    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token ids."""

    @abstractmethod
    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping unknown ids."""

    @staticmethod
    @abstractmethod
    def _is_declared_by(config: dict[str, Any]) -> bool:
        """Return whether the config matches the tokenization pipeline that this class implements."""

    @cached_property
    def _rules(self) -> MergeRules:
        return MergeRules(len(self.spellings), self.symbol_tokens, self.merges)

    @cached_property
    def _special(self) -> re.Pattern[str]:
        return re.compile(
            "(" + "|".join([*map(re.escape, self.special_ids), r"\b\B"]) + ")"
        )

    def _ids_of(self, words: TokenizedTexts) -> pa.ListArray:
        """Encode each sequence of words. A word that matches a special token maps directly to its id."""
        fixed_ids = {
            "": [],
            **{token: [token_id] for token, token_id in self.special_ids.items()},
        }
        indices = (
            pc.index_in(words.vocabulary, pa.array(fixed_ids))
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        regular_positions = np.flatnonzero(indices < 0)
        indices[regular_positions] = len(fixed_ids) + np.arange(len(regular_positions))
        encoded = encode_words(words.vocabulary.take(regular_positions), self._rules)
        return _gather_token_ids(
            pa.concat_arrays(
                [pa.array(fixed_ids.values(), encoded.type), encoded]
            ).take(indices),
            words,
        )


class ByteBpe(Vocabulary):
    """Lossless byte-level BPE vocabulary that preserves case and whitespace, so every text round-trips."""

    KIND = "a lossless byte-level BPE vocabulary"

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_SPACED_WORD_PATTERN), "isolated"
        )

        def pre_tokenize(part: str) -> list[str]:
            return (
                [part]
                if part in self.special_ids
                else [word for word, _ in splitter.pre_tokenize_str(part)]
            )

        chunks = _split_before_spaces(texts)
        chunk_parts = map(self._special.split, chunks.vocabulary.to_pylist())
        words = pa.array(
            [
                [word for part in parts for word in pre_tokenize(part)]
                for parts in chunk_parts
            ],
            pa.list_(pa.string()),
        )
        return _gather_token_ids(
            self._ids_of(
                _dictionary_encode_words(words.flatten(), words.offsets.to_numpy())
            ),
            chunks,
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids to text, replacing incomplete UTF-8 sequences with U+FFFD and skipping unknown ids."""
        joined = pc.binary_join(_lookup_tokens(ids, self._token_bytes), pa.scalar(b""))
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @staticmethod
    def _is_declared_by(config: dict[str, Any]) -> bool:
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and _BYTE_LEVEL.items() <= (config["pre_tokenizer"] or {}).items()
            and (config["decoder"] or {}).get("type") == "ByteLevel"
            and not config["model"].get("end_of_word_suffix")
            and not any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
            and not any(" " in token["content"] for token in added_tokens)
        )

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        tokens = self.spellings.to_pylist()
        return pa.array(
            [
                (
                    token.encode()
                    if token in self.special_ids
                    else bytes(map(char_to_byte.get, token))
                )
                for token in tokens
            ]
        )


class WordBpe(Vocabulary):
    """Byte-level BPE vocabulary that lowercases text, adds an end-of-word suffix and drops whitespace."""

    KIND = "a lower-casing byte-level BPE vocabulary with word ends"

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        chunks = split_words(texts)
        return _gather_token_ids(
            self._ids_of(split_words(self._separate_words(chunks.vocabulary))), chunks
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Join the token strings with spaces, since the config has no decoder. Unknown ids are skipped."""
        return pc.binary_join(_lookup_tokens(ids, self.spellings), " ")

    @staticmethod
    def _is_declared_by(config: dict[str, Any]) -> bool:
        return (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and config["decoder"] is None
            and bool(config["model"].get("end_of_word_suffix"))
        )

    def _separate_words(self, chunks: pa.StringArray) -> pa.StringArray:
        """Normalize chunks that contain no ASCII whitespace and delimit their words with spaces.

        Chunks with a special token or an unusual character fall back to `tokenizers` to use its Unicode tables.
        """
        special_regex = self._special
        normalizer = tokenizers.normalizers.Sequence(
            [tokenizers.normalizers.NFC(), tokenizers.normalizers.Lowercase()]
        )
        splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(_WORD_PATTERN), "removed", invert=True
        )

        def pre_tokenize(part: str) -> str:
            if part in self.special_ids:
                return part
            return " ".join(
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(part))
            )

        needs_fallback = pc.match_substring_regex(
            chunks, f"{_UNUSUAL_CHARACTER_PATTERN}|{special_regex.pattern}"
        )
        fallback_chunks = [
            " ".join(map(pre_tokenize, special_regex.split(chunk)))
            for chunk in chunks.filter(needs_fallback).to_pylist()
        ]
        fast_path_chunks = pc.replace_substring_regex(
            pc.utf8_lower(chunks), _WORD_PATTERN, r"\0 "
        )
        return pc.replace_with_mask(
            fast_path_chunks, needs_fallback, pa.array(fallback_chunks, pa.string())
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add `ids` and `n_tokens` columns, plus `decoded` in the same pass if `round_trip` is set.

    Texts are never truncated and no special tokens are added; special tokens already in the text map to their
    ids. Null or empty text produces no ids. Encoding is deterministic, and ties between merges go to the
    leftmost. Other columns pass through unchanged, including nulls, unless they share an output column's name.
    """

    def encode_batch(texts: pa.StringArray) -> TextMetrics:
        ids = vocabulary.encode(texts)
        encoded = {
            "ids": pack_ids(ids.values.to_numpy(), ids.offsets.to_numpy()),
            "n_tokens": ids.value_lengths(),
        }
        return encoded | {"decoded": vocabulary.decode(ids)} if round_trip else encoded

    schema = "ids binary, n_tokens bigint" + (", decoded string" if round_trip else "")
    return with_text_metrics(
        docs, sanitize_text(text_col), encode_batch, schema, BATCH_BYTES
    )


def decode_documents(
    docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace the `decoded` column. Null or empty ids decode to an empty string."""

    def decode_batch(packed_ids: pa.BinaryArray) -> TextMetrics:
        data, offsets = get_utf8_buffers(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(f"{ids_col} must hold whole 32-bit ids")
        return {
            "decoded": vocabulary.decode(
                make_list_array(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))
            )
        }

    return with_text_metrics(
        docs, F.coalesce(column(ids_col), F.lit(b"")), decode_batch, "decoded string"
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return from_bytes(
        ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize, pa.binary()
    )


def _split_before_spaces(texts: pa.StringArray) -> TokenizedTexts:
    """Split before each space that starts a whitespace run. No word spans a boundary, and most chunks repeat."""
    data, offsets = get_utf8_buffers(texts)
    spaces = np.flatnonzero(data[1:] == ord(" ")) + 1
    boundaries = np.union1d(
        spaces[~np.isin(data[spaces - 1], _WHITE_SPACE_ENDINGS)], offsets
    )
    return _dictionary_encode_words(
        from_bytes(data, boundaries, pa.string()), np.searchsorted(boundaries, offsets)
    )


def _dictionary_encode_words(
    words: pa.StringArray, offsets: np.ndarray
) -> TokenizedTexts:
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _lookup_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.ListArray:
    """Look up the token for each id, skipping unknown ids."""
    flat_ids = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    unknown = np.flatnonzero(flat_ids >= len(tokens))
    return make_list_array(
        offsets - np.searchsorted(unknown, offsets),
        tokens.take(np.delete(flat_ids, unknown)),
    )


def _gather_token_ids(
    ids_by_entry: pa.ListArray, words: TokenizedTexts
) -> pa.ListArray:
    """Assemble each text's token ids from the ids of its dictionary entries."""
    ids_by_word = ids_by_entry.take(words.codes)
    return make_list_array(
        ids_by_word.offsets.to_numpy()[words.offsets], ids_by_word.values
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible Latin-1 bytes map to themselves, the rest to U+0100 and above."""
    substitute_code_points = iter(range(0x100, 0x200))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(substitute_code_points)
        )
        for byte in range(256)
    ]


def _validate_merge_order(merges: np.ndarray, n_tokens: int) -> None:
    """Check that each merged token is produced exactly once and after its parts, as the trie traversal requires."""
    ranks = np.arange(len(merges))
    token_ranks = np.full(n_tokens, -1)
    token_ranks[merges[:, 2]] = ranks
    if (token_ranks[merges[:, 2]] != ranks).any() or (
        token_ranks[merges[:, :2]] >= ranks[:, None]
    ).any():
        raise ValueError("the merges make a token twice or use one before making it")
