"""Find similar pairs in LSH buckets that are too large for the sliding window to cover.

A bucket holds the vectors that share a signature prefix in a pass, and is contiguous in that pass's sort order.
A pair's collision probability depends only on its angle. The window covers small buckets and this module
compares the dense ones, so every pair is found with that probability regardless of local density.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.frames import checkpoint_and_clean_shuffle, tiles
from txrisk.llm.projection_passes import (
    SIGNATURE_BITS,
    signature_prefixes,
    unit_vectors,
)
from txrisk.operators.components import local_component_labels
from txrisk.operators.joins import Lookup

_SAMPLE_ROWS = 1_000
# Approximate cost of processing one vector in a pass, measured in pairwise comparisons within a tile.
_PAIRS_PER_SORTED_ROW = 1_000
_TILE_ROWS = 2_000
# Passes are batched up to this many rows; larger tables are processed one pass at a time.
_MAX_ROWS_PER_BATCH = 2_000_000


def required_passes(n_bits: int, threshold: float, recall: float) -> int:
    """Return the number of passes needed for a pair at the threshold to share a bucket with probability `recall`."""
    if n_bits == 0:
        return 1
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def choose_bucket_bits(
    vectors: DataFrame, n_vectors: int, threshold: float, recall: float, window: int
) -> int:
    """Choose the cheapest bucket prefix length. More bits split up dense clusters but require more passes.

    Density is estimated from pairwise angles in a sample. This only affects cost: any length achieves `recall`.
    """
    if n_vectors <= window:
        return 0
    sample_df = vectors.filter(
        F.pmod(F.xxhash64("id"), F.lit(n_vectors)) < _SAMPLE_ROWS
    )
    sample = sample_df.select("vector").toArrow()["vector"].combine_chunks()
    lengths = sample.value_lengths().to_numpy()
    angle_histogram = np.zeros(181)
    for length in np.unique(lengths):
        normalized = unit_vectors(sample.filter(lengths == length))
        cosines = (normalized @ normalized.T).clip(-1, 1)
        degrees = np.rint(np.degrees(np.arccos(cosines[cosines < threshold])))
        angle_histogram += np.bincount(
            degrees.astype(np.int64), minlength=len(angle_histogram)
        )
    non_matches_per_vector = angle_histogram * n_vectors / max(len(sample), 1) ** 2
    bit_match_probs = np.linspace(1, 0, len(non_matches_per_vector))

    def estimate_cost(n_bits: int) -> float:
        return required_passes(n_bits, threshold, recall) * (
            _PAIRS_PER_SORTED_ROW + non_matches_per_vector @ bit_match_probs**n_bits
        )

    min_bits = math.ceil(math.log2(n_vectors / window)) + 1
    return min(range(min_bits, SIGNATURE_BITS + 1), key=estimate_cost)


def find_dense_bucket_links(
    vectors: DataFrame,
    components: DataFrame,
    threshold: float,
    window: int,
    n_bits: int,
    n_passes: int,
) -> DataFrame:
    """Return materialized edges (a, b) connecting the `components` of pairs that meet `threshold` in a dense bucket.

    `vectors` has a unique `id` and a valid `vector`; `components` maps each `node` linked so far to its
    `component`. Both should be materialized. Rows in a bucket's largest component are not compared with each
    other, which avoids quadratic cost for large clusters of near-duplicates.
    """

    def merge_tile_components(tile: pa.Table) -> pa.Table:
        normalized = unit_vectors(tile["vector"].combine_chunks())
        is_query = tile["is_query"].to_numpy()
        component_ids, codes = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        query_rows, index_rows = np.nonzero(
            normalized[is_query] @ normalized[~is_query].T >= threshold
        )
        roots = component_ids[
            local_component_labels(
                len(component_ids),
                np.stack([codes[is_query][query_rows], codes[~is_query][index_rows]]),
            )
        ]
        return pa.table({"a": component_ids, "b": roots}).filter(component_ids != roots)

    def find_batch_links(passes: range) -> DataFrame:
        with_signatures = with_components.select(
            "*",
            F.posexplode(signature_prefixes("vector", passes, n_bits)).alias(
                "number", "bits"
            ),
        )
        bucketed = with_signatures.selectExpr(
            "struct(size(vector) AS length, number, bits) AS group",
            *with_components.columns,
        )
        component_sizes = bucketed.groupBy("group", "component").agg(
            F.count("*").alias("n_rows")
        )
        buckets = component_sizes.groupBy("group").agg(
            F.sum("n_rows").alias("n_rows"),
            F.max(F.struct("n_rows", "component")).alias("largest"),
        )
        unresolved_buckets = buckets.filter(
            F.col("n_rows") > F.greatest(F.lit(window + 1), "largest.n_rows")
        )
        bucket_lookup = Lookup(
            checkpoint_and_clean_shuffle(
                unresolved_buckets.selectExpr("group", "largest.component AS largest")
            ),
            ["group"],
        )
        members = checkpoint_and_clean_shuffle(bucket_lookup.join(bucketed))
        tiled = tiles(members, F.lit(1), F.expr("component <> largest"), _TILE_ROWS)
        by_tile = tiled.groupBy("group", "query_block", "index_block")
        return checkpoint_and_clean_shuffle(
            by_tile.applyInArrow(merge_tile_components, "a bigint, b bigint")
        )

    joined = Lookup(components.withColumnRenamed("node", "id"), ["id"]).join(
        vectors, "left"
    )
    with_components = checkpoint_and_clean_shuffle(
        joined.selectExpr("id", "vector", "nvl(component, id) AS component")
    )
    passes_per_batch = max(1, _MAX_ROWS_PER_BATCH // max(with_components.count(), 1))
    batches = (
        range(start, min(start + passes_per_batch, n_passes))
        for start in range(0, n_passes, passes_per_batch)
    )
    return reduce(DataFrame.union, map(find_batch_links, batches))
