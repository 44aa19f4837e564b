"""Test the trie-based BPE encoder against the `tokenizers` library and a naive pairwise merge implementation."""

import os
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import edge_case_texts, collect_sorted_by_id, documents
from txrisk.llm.bpe import ByteBpe, WordBpe, decode_documents, encode_documents
from txrisk.llm.bpe_trie import END_OF_WORD, MergeRules, build_trie, encode_words
from txrisk.llm.queries import VOCABULARY_FILE
from txrisk.sources.tables import create_local_dataframe

LOSSLESS_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "'",
    " ",
    " ",
    "\x85",
    "é",
    "Σ",
    "a",
    "1",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def lossless():
    """Return the vocabulary that preserves case and whitespace, along with its reference tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], LOSSLESS_FILE)
    return ByteBpe.load(path), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(texts, vocabulary, reference):
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in expected
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=8).map(
            "".join
        ),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, library, texts):
    assert_matches_reference_tokenizer(texts, vocabulary, library)


def test_code_points_below_u2100_match_reference_in_varied_contexts(
    vocabulary, library
):
    assert_matches_reference_tokenizer(
        [f"{c} a{c}b 1{c}2 .{c}'s {c}{c}{c}" for c in map(chr, range(0x2100))],
        vocabulary,
        library,
    )


def test_lossless_vocabulary_matches_reference_on_whitespace_and_special_tokens(
    lossless,
):
    rng = Random(8)
    fragments = [*TEXT_FRAGMENTS, " ", " ", "\n", "\t", "\u3000", "à", "Word", "🙂"]
    assert_matches_reference_tokenizer(
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5_000)],
        *lossless,
    )
    assert_matches_reference_tokenizer(
        [f"{c} a{c}b {c}  1{c}'s {c}{c} " for c in map(chr, range(0x3100))], *lossless
    )
    assert_matches_reference_tokenizer(["", ""], *lossless)


def test_lossless_vocabulary_round_trips_documents(spark, lossless):
    texts, (vocabulary, _) = edge_case_texts(), lossless
    decoded_df = decode_documents(
        encode_documents(documents(spark, texts), vocabulary), vocabulary
    )
    assert [row.decoded for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in texts
    ]


def test_decoding_truncated_multibyte_character_matches_reference(lossless):
    vocabulary, reference = lossless
    truncated_ids = reference.encode("a 𝔘").ids[:-1]
    assert (
        vocabulary.decode(pa.array([truncated_ids])).to_pylist()
        == [reference.decode(truncated_ids)]
        == ["a \ufffd"]
    )


def test_trie_encoding_matches_naive_bpe():
    rng = Random(6)
    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(20):
        inner_tokens, final_tokens, merges = (
            [97, 98],
            [97 + END_OF_WORD, 98 + END_OF_WORD],
            {},
        )
        for token in range(512, 540):
            pair = rng.choice(inner_tokens[:6]), rng.choice(inner_tokens + final_tokens)
            if merges.setdefault(pair, token) == token:
                (inner_tokens if pair[1] in inner_tokens else final_tokens).append(
                    token
                )

        def naive_encode(word, merges=merges):
            tokens = [*word[:-1].encode(), ord(word[-1]) + END_OF_WORD]
            while candidates := [
                (merges[pair], i)
                for i, pair in enumerate(pairwise(tokens))
                if pair in merges
            ]:
                token, i = min(candidates)
                tokens[i : i + 2] = [token]
            return tokens

        rules = MergeRules(
            540,
            range(512),
            np.array([(*pair, token) for pair, token in merges.items()]),
        )
        assert encode_words(pa.array(words), rules).to_pylist() == list(
            map(naive_encode, words)
        )


def test_trie_stores_shared_prefix_once():
    trie = build_trie(pa.array(["tea", "to", "team", "ten"]))
    assert "".join(chr(symbol % END_OF_WORD) for symbol in trie.symbols) == "teaamno"
    assert (trie.depths.tolist(), trie.word_of_leaf.tolist()) == (
        [0, 1, 2, 2, 3, 2, 1],
        [0, 2, 3, 1],
    )


def test_documents_encode_without_truncation_and_decode_in_one_or_two_passes(
    spark, vocabulary, library
):
    texts = edge_case_texts()
    encoded_df = encode_documents(
        documents(spark, texts), vocabulary, round_trip=True
    ).withColumnRenamed("decoded", "at_once")
    for text, row in zip(
        texts,
        collect_sorted_by_id(decode_documents(encoded_df, vocabulary)),
        strict=True,
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert (
            row.decoded == row.at_once == library.decode(ids, skip_special_tokens=False)
        )


def test_decode_returns_empty_string_for_null_and_skips_unknown_ids(spark, vocabulary):
    encoded_df = create_local_dataframe(
        spark,
        [(0, None), (1, np.array([0, 70_000, 256], "<u4").tobytes())],
        "doc_id int, ids binary",
    )
    assert [
        row.decoded
        for row in collect_sorted_by_id(decode_documents(encoded_df, vocabulary))
    ] == ["", "! !</w>"]


def test_load_rejects_wrong_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], LOSSLESS_FILE))
    with pytest.raises(ValueError, match="lossless"):
        ByteBpe.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
