"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import assert_same_rows, collect_rows, session_settings
from tests.test_lost_executors import simulate_executor_loss
from txrisk.llm import embeddings
from txrisk.llm.embeddings import find_near_duplicate_vectors
from txrisk.llm.frames import checkpoint_and_clean_shuffle
from txrisk.llm.projection_passes import find_window_links
from txrisk.sources.tables import create_local_dataframe


def vector_table(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def brute_force_duplicates(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, components = unit_vectors @ unit_vectors.T >= 0.9, np.arange(
        len(vectors)
    )
    while (
        (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
        != components
    ).any():
        components = min_labels
    return [
        (i, int(adjacency[i].sum()) - 1, int(root_id), bool(root_id == i))
        for i, root_id in enumerate(components)
    ]


def rotate_to_cosine(rng, vectors, cosine):
    """Return random unit vectors with exactly the given cosine similarity to the input vectors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.normal(size=vectors.shape)
    noise -= (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


@pytest.mark.usefixtures("as_if_large")
def test_counts_are_exact_for_chains_duplicates_and_clusters_larger_than_window(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    tight_cluster, loose_cluster, duplicates = (
        np.tile(rng.normal(size=16), (size, 1)) for size in (300, 200, 60)
    )
    chain = np.zeros((8, 16))
    chain[:, 0], chain[:, 1] = np.cos(0.3 * np.arange(8)), np.sin(0.3 * np.arange(8))
    groups = [
        rotate_to_cosine(rng, tight_cluster, 0.995),
        rotate_to_cosine(rng, loose_cluster, 0.955),
        duplicates,
        rotate_to_cosine(rng, duplicates[:5], 0.96),
        3 * duplicates[:2],
    ]
    vectors = rng.permutation(np.vstack([*groups, chain, rng.normal(size=(300, 16))]))
    monkeypatch.setattr(embeddings, "_TILE_ROWS", 70)
    result_df = find_near_duplicate_vectors(
        vector_table(spark, list(enumerate(vectors.tolist()))), recall=0.9999, window=16
    )
    assert sorted(collect_rows(result_df)) == brute_force_duplicates(vectors)


def test_recalls_pairs_just_above_threshold_without_false_positives(spark):
    rng = np.random.default_rng(4)
    anchors = rng.normal(size=(2_000, 64))
    vectors = np.vstack(
        [
            anchors,
            rotate_to_cosine(rng, anchors[:1_000], 0.9 + 1e-9),
            rotate_to_cosine(rng, anchors[1_000:], 0.9 - 1e-9),
        ]
    )
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(
                vector_table(spark, list(enumerate(vectors.tolist()))), window=32
            )
        )
    )
    n_links, expected = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_duplicates(vectors))
    )
    assert (
        expected.sum() == 2_000
        and (n_links <= expected).all()
        and n_links.sum() >= 0.98 * expected.sum()
    )


def test_recalls_pairs_in_large_dense_cluster(spark):
    rng = np.random.default_rng(8)
    anchors = rotate_to_cosine(
        rng, np.tile(rng.normal(size=64), (1_000, 1)), math.sqrt(0.75)
    )
    vectors = np.vstack(
        [
            anchors,
            rotate_to_cosine(rng, anchors, 0.9 + 1e-9),
            rng.normal(size=(4_000, 64)),
        ]
    )
    actual = sorted(
        collect_rows(
            find_near_duplicate_vectors(
                vector_table(spark, list(enumerate(vectors.tolist()))), window=8
            )
        )
    )
    n_links, expected = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_duplicates(vectors))
    )
    assert expected.sum() >= 2_000 and (n_links <= expected).all()
    assert n_links.sum() >= 0.98 * expected.sum()


@pytest.mark.usefixtures("as_if_large")
def test_outlier_links_to_its_only_match_in_near_duplicate_cluster(spark):
    rng = np.random.default_rng(9)
    centre = np.eye(64)[:1]
    cluster = rotate_to_cosine(rng, np.tile(centre, (600, 1)), math.cos(0.1))
    radial_directions = (cluster[:20] - math.cos(0.1) * centre) / math.sin(0.1)
    angle = 0.1 + math.acos(0.901)
    vectors = np.vstack(
        [cluster, math.cos(angle) * centre + math.sin(angle) * radial_directions]
    )
    result_df = find_near_duplicate_vectors(
        vector_table(spark, list(enumerate(vectors.tolist()))), recall=0.9999, window=16
    )
    expected = brute_force_duplicates(vectors)
    assert {row[1:] for row in expected[600:]} == {(1, 0, False)} and sorted(
        collect_rows(result_df)
    ) == expected


@pytest.mark.usefixtures("as_if_large")
def test_windows_span_smaller_range_partitions_and_arrow_batches(spark):
    rng = np.random.default_rng(5)
    anchors = rng.normal(size=(60, 64))
    vectors = np.vstack(
        [
            anchors,
            rotate_to_cosine(rng, anchors[:30], 0.9 + 1e-9),
            rotate_to_cosine(rng, anchors[30:], 0.95),
        ]
    )
    vectors_df = vector_table(spark, list(enumerate(vectors.tolist()))).toDF(
        "id", "vector"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        links = collect_rows(
            find_window_links(
                vectors_df, threshold=0.9, window=len(vectors), n_passes=1
            )
        )
    assert {tuple(sorted(link)) for link in links} == {
        (anchor_id, anchor_id + 60) for anchor_id in range(60)
    }


def test_links_are_unaffected_by_passes_per_sort_and_executor_loss(spark, monkeypatch):
    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    def collect_links(passes_per_sort):
        monkeypatch.setattr(
            "txrisk.llm.projection_passes._PASSES_PER_SORT", passes_per_sort
        )
        return {
            tuple(sorted(link))
            for link in collect_rows(
                find_window_links(vectors_df, threshold=0.9, window=4, n_passes=5)
            )
        }

    rng = np.random.default_rng(7)
    original_checkpoint = DataFrame.checkpoint
    anchors = rng.normal(size=(300, 64))
    vectors = np.vstack([anchors, rotate_to_cosine(rng, anchors, 0.91)])
    vectors_df = vector_table(spark, list(enumerate(vectors.tolist()))).toDF(
        "id", "vector"
    )
    single_sort_links = collect_links(5)
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    # Five passes are too few for full recall, so a skipped or repeated pass would change the result.
    assert 150 < len(single_sort_links) < 300 and collect_links(2) == single_sort_links


def test_checkpoint_cleans_up_shuffles_and_keeps_source_usable(spark):
    def get_shuffle_ids():
        tracker = spark.sparkContext._jsc.env().mapOutputTracker()
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    source_df = (
        spark.range(100).repartitionByRange(3, "id").groupBy(F.col("id") % 2).count()
    )
    expected = sorted(collect_rows(source_df))
    initial_shuffle_ids = get_shuffle_ids()
    checkpointed_df = checkpoint_and_clean_shuffle(source_df)
    assert initial_shuffle_ids and get_shuffle_ids() <= initial_shuffle_ids
    assert (
        sorted(collect_rows(checkpointed_df))
        == sorted(collect_rows(source_df))
        == expected
    )


def test_outlier_with_smallest_id_does_not_trigger_all_pairs_comparison(
    spark, monkeypatch
):
    def tiles_spy(members, weight, is_query, block_weight):
        query_ids.extend(row.id for row in members.filter(is_query).collect())
        return original_tiles(members, weight, is_query, block_weight)

    rng = np.random.default_rng(6)
    query_ids = []
    original_tiles = embeddings.tiles
    centre = np.tile(rng.normal(size=64), (200, 1))
    vectors = np.vstack(
        [rotate_to_cosine(rng, centre[:1], 0.92), rotate_to_cosine(rng, centre, 0.98)]
    )
    monkeypatch.setattr(embeddings, "tiles", tiles_spy)
    result_df = find_near_duplicate_vectors(
        vector_table(spark, list(enumerate(vectors.tolist())))
    )
    assert sorted(collect_rows(result_df)) == brute_force_duplicates(
        vectors
    ) and query_ids == [0]


def test_handles_invalid_vectors_duplicate_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, None),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [2.0, 0.1, 0.0]), (None, [1.0, 0.0])]
    vectors_df = vector_table(spark, rows).withColumns(
        dict.fromkeys(["id", "vector", "weight", "kept"], F.lit("clash"))
    )
    linked_rows = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    ]
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df),
        [*[(n, 0, n, True) for n in range(12)], *linked_rows, (None, 0, None, True)],
    )


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = vector_table(
        spark, [(1, [1.0, 0.0, 0.0, 0.0]), (2, [1.0, 1.0, 1.0, 1.0])]
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, threshold=0.5),
        [(1, 1, 1, True), (2, 1, 1, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vector_table(spark, [])).collect() == []
