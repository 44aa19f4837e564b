"""Test the Jaccard join and its inverted index search against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.llm.corpus import edge_case_texts, documents, generate_text
from tests.support import assert_same_rows, collect_rows
from tests.test_lost_executors import simulate_executor_loss
from txrisk.llm.divide_skip import InvertedIndex
from txrisk.llm.jaccard import JaccardJoin, drop_near_duplicates
from txrisk.llm.shingles import ShingleSets
from txrisk.sources.tables import create_local_dataframe


def shingles(text, n_words=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, bool(words)))
    }


def brute_force_links(sets, threshold=0.75):
    pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    similarities = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    )
    return [link for link in similarities if link[2] >= threshold]


def brute_force_components(sets, threshold=0.75):
    components = list(range(len(sets)))
    for a, b, _ in brute_force_links(sets, threshold):
        min_label, max_label = sorted([components[a], components[b]])
        components = [
            min_label if component == max_label else component
            for component in components
        ]
    return [
        (doc_id, len(sets[doc_id]), component)
        for doc_id, component in enumerate(components)
    ]


def generate_overlapping_texts(rng):
    """Generate near-duplicate clusters, a chain of successive edits, and texts dominated by a shared passage."""

    def mutate(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    tight_base, loose_base, passage, chain_words = (
        generate_text(rng, 100).split() for _ in range(4)
    )
    texts = [mutate(tight_base, 1) for _ in range(60)] + [
        mutate(loose_base, rng.randint(1, 4)) for _ in range(60)
    ]
    texts += [tight_base] * 30
    texts += [
        passage + generate_text(rng, rng.randint(5, 60)).split() for _ in range(60)
    ]
    texts += [chain_words := mutate(chain_words, 2) for _ in range(20)]
    texts += [generate_text(rng, rng.randint(1, 30)).split() for _ in range(40)]
    rng.shuffle(texts)
    return [rng.choice([" ", "\n\t"]).join(words) for words in texts]


def test_index_search_returns_exactly_the_sets_meeting_min_overlap():
    rng = Random(10)
    for _ in range(40):
        words = [f"w{n}" for n in range(rng.randint(3, 200))]
        sets = [
            set(
                rng.choices(
                    words,
                    [1 / (n + 1) for n in range(len(words))],
                    k=rng.randint(1, 150),
                )
            )
            for _ in range(30)
        ]
        index = InvertedIndex(
            ShingleSets.of_texts(pa.array([" ".join(words) for words in sets]), 1)
        )
        for query_id, query_set in enumerate(sets):
            min_overlaps = np.array(
                [rng.randint(1, 3) + len(query_set) // 2 for _ in sets]
            )
            is_candidate = np.array(
                [
                    set_id != query_id and rng.random() < 0.7
                    for set_id in range(len(sets))
                ]
            )
            overlaps = [
                (set_id, len(query_set & other))
                for set_id, other in enumerate(sets)
                if is_candidate[set_id]
            ]
            assert list(index.search(query_id, min_overlaps, is_candidate)) == [
                pair for pair in overlaps if pair[1] >= min_overlaps[pair[0]]
            ]


@pytest.mark.parametrize("block_shingles", [1_500, 200_000])
def test_links_and_components_match_brute_force(spark, block_shingles):
    texts = generate_overlapping_texts(Random(11)) + edge_case_texts()
    sets = list(map(shingles, texts))
    representatives = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    join = JaccardJoin(documents(spark, texts), block_shingles=block_shingles)
    assert sorted(collect_rows(join.components())) == brute_force_components(sets)
    assert [
        row[2] for row in sorted(collect_rows(join.membership()))
    ] == representatives
    assert_same_rows(
        join.links(),
        [link for link in brute_force_links(sets) if {*link[:2]} <= {*representatives}],
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_with_custom_settings_and_no_broadcasts_tolerates_executor_loss(
    spark, monkeypatch
):
    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    rng = Random(12)
    original_checkpoint = DataFrame.checkpoint
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(1, 9))) for _ in range(250)]
    monkeypatch.setattr("txrisk.llm.frames.MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    components_df = JaccardJoin(
        documents(spark, texts), threshold=0.5, n_words=2, block_shingles=2_000
    ).components()
    assert sorted(collect_rows(components_df)) == brute_force_components(
        [shingles(text, 2) for text in texts], 0.5
    )


def test_handles_ties_casing_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        *[
            (5, "a b c d e f g"),
            (5, "a b c d e f g"),
            (6, "A B C D E F G H"),
            (7, "a b c d e f"),
        ],
        *[
            (-2, "é"),
            (-1, "É"),
            (8, "é"),
            (None, "é"),
            (None, "é"),
            (9, None),
            (10, None),
            (11, " "),
        ],
    ]
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string")
    docs = docs.withColumns(
        dict.fromkeys(["id", "_id", "size", "component_id"], F.lit(0))
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, 0, 0, 0, 0) for row in rows[1:] if row[0] not in (6, 8)],
    )


def test_duplicate_id_connects_matches_of_both_texts(spark):
    first_text = generate_text(Random(1), 80)
    second_text = generate_text(Random(2), 200)
    rows = [
        (1, f"{first_text} more"),
        (2, first_text),
        (2, second_text),
        (3, f"{second_text} more"),
        (4, "apart"),
    ]
    components_df = JaccardJoin(
        create_local_dataframe(spark, rows, "doc_id bigint, text string")
    ).components()
    assert_same_rows(
        components_df.select("doc_id", "component_id"),
        [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)],
    )


def test_empty_input_returns_no_rows(spark):
    join = JaccardJoin(documents(spark, []))
    assert (
        join.components().collect()
        == join.links().collect()
        == join.membership().collect()
        == []
    )
