"""Near-duplicate embedding detection using sorted random projection signatures.

Each pass hashes every vector to the sign bits of new random projections, sorts by that signature, and compares
vectors within a sliding window (Charikar, 2002; Ravichandran, Pantel and Hovy, 2005). Similar vectors tend to
share a signature prefix and so become candidates in some pass. Buckets larger than the window are compared
exhaustively. Verified pairs from all passes are merged into connected components, and the links within each
component are then counted exactly, so the window size does not cap a vector's link count.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.crowded_buckets import (
    choose_bucket_bits,
    find_dense_bucket_links,
    required_passes,
)
from txrisk.llm.frames import column, filter_by_ids, checkpoint_and_clean_shuffle, tiles
from txrisk.llm.projection_passes import (
    cosine_similarity,
    unit_vectors,
    find_window_links,
)
from txrisk.operators.components import connected_components_by_min_node
from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

_TILE_ROWS = 2_000
# Prevents floating-point error from placing a borderline vector inside a component's core.
_CORE_MARGIN = 1e-9


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    window: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate vectors and return one row per integer id.

    The output has `vec_id`, `n_links`, `component_id` (the smallest reachable id) and `kept` (true for that id).

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. Enough passes
    are run to find a pair exactly at the threshold with probability `recall`, even inside a dense cluster.
    More similar pairs have higher recall, and identical vectors are always linked.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Rows are deduplicated by id, keeping the smallest valid vector.
    A null id has no links and a null component. Other columns are ignored regardless of their names.
    Empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and the window must be positive"
        )
    df = vectors.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    duplicate_groups = _group_exact_duplicates(df)
    distinct_vectors = duplicate_groups.filter(
        "id = node AND vector IS NOT NULL"
    ).select("id", "vector", "weight")
    components = _find_components(distinct_vectors, threshold, recall, window)
    linked_vectors = filter_by_ids(
        distinct_vectors, "id", components.select("node"), "left_semi"
    )
    link_counts = _count_links(
        linked_vectors.join(components.toDF("id", "group"), "id"), threshold
    )

    component_id = F.coalesce("group", "node")
    return (
        Lookup(link_counts.withColumnRenamed("id", "node"), ["node"])
        .join(duplicate_groups.drop("vector"), "left")
        .select(
            F.col("id").alias("vec_id"),
            (F.col("weight") - 1 + F.zeroifnull("n_links")).alias("n_links"),
            component_id.alias("component_id"),
            F.col("id").eqNullSafe(component_id).alias("kept"),
        )
    )


def _find_components(
    distinct_vectors: DataFrame, threshold: float, recall: float, window: int
) -> DataFrame:
    """Return the `component` of each linked `node`.

    The window passes run first so that near-duplicate clusters are known before dense buckets are compared.
    """
    n_bits = choose_bucket_bits(
        distinct_vectors, distinct_vectors.count(), threshold, recall, window
    )
    n_passes = required_passes(n_bits, threshold, recall)
    components = connected_components_by_min_node(
        find_window_links(distinct_vectors, threshold, window, n_passes)
    )
    if n_bits == 0:
        return components
    bucket_links = find_dense_bucket_links(
        distinct_vectors, components, threshold, window, n_bits, n_passes
    )
    return (
        components
        if bucket_links.isEmpty()
        else connected_components_by_min_node(
            bucket_links.union(components.toDF("a", "b"))
        )
    )


def _group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Group identical vectors and return one row per id.

    Each row has its `vector` (null if invalid), the group's smallest id (`node`) and the group size (`weight`).
    """
    is_valid = F.expr("""id IS NOT NULL AND exists(vector, x -> x <> 0)
        AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))""")
    deduplicated = checkpoint_and_clean_shuffle(
        df.groupBy("id").agg(F.min(F.when(is_valid, F.col("vector"))).alias("vector"))
    )
    digest_cols = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "vector") for seed in range(2)
    }
    hashed = deduplicated.withColumns(digest_cols)
    by_digest = hashed.filter("vector IS NOT NULL").groupBy(*digest_cols)
    group_sizes = by_digest.agg(F.min("id").alias("node"), F.count("*").alias("weight"))
    duplicate_groups = Lookup(group_sizes.filter("weight > 1"), list(digest_cols)).join(
        hashed, "left"
    )
    return checkpoint_and_clean_shuffle(
        duplicate_groups.selectExpr(
            "id", "vector", "nvl(node, id) AS node", "nvl(weight, 1) AS weight"
        )
    )


def _compute_centroids(members: DataFrame) -> Lookup:
    """Compute each component's mean direction, which stays within a dense cluster despite outliers.

    The choice of centroid does not affect link counts. Each dimension is aggregated under its own key, so no
    single task collects all the partial sums of a large component.
    """
    with_scale = members.selectExpr(
        "group",
        "vector",
        "double(greatest(array_max(vector), -array_min(vector))) AS largest",
    )
    exploded = with_scale.select(
        "group", "largest", F.posexplode("vector").alias("axis", "value")
    )
    axis_sums = exploded.groupBy("group", "axis").agg(
        F.expr("sum(value / largest) AS total")
    )
    totals = axis_sums.groupBy("group").agg(
        F.expr("sort_array(collect_list(struct(axis, total))).total AS total")
    )
    centroid_expr = (
        "if(exists(total, x -> x <> 0), total, array_repeat(1D, size(total))) AS centre"
    )
    return Lookup(totals.selectExpr("group", centroid_expr), ["group"])


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Sum the `weight` of the other vectors linked to each distinct vector in a component (`group`).

    A component's core is the set of vectors within half the threshold angle of its centroid. By the triangle
    inequality they are all linked, so they are counted without pairwise comparison. Only vectors outside the
    core are compared with the rest of their component, in tiles that return counts rather than pairs.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        normalized = unit_vectors(tile["vector"].combine_chunks())
        ids, weights, in_core, is_query = (
            tile[name].to_numpy() for name in ("id", "weight", "in_core", "is_query")
        )
        is_linked = (normalized[is_query] @ normalized[~is_query].T >= threshold) & (
            ids[is_query, None] != ids[~is_query]
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[is_query], n_links[~is_query] = (
            is_linked @ weights[~is_query],
            weights[is_query] @ is_linked * in_core[~is_query],
        )
        return pa.table({"group": tile["group"], "id": ids, "n_links": n_links}).filter(
            n_links > 0
        )

    in_core = (
        cosine_similarity("vector", "centre")
        >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    )
    with_core_flag = materialize(
        _compute_centroids(members)
        .join(members)
        .select(*members.columns, in_core.alias("in_core"))
    )

    core = with_core_flag.filter("in_core").drop("vector")
    core_weights = Lookup(
        core.groupBy("group").agg(F.sum("weight").alias("core_weight")), ["group"]
    )
    core_counts = core_weights.join(core).selectExpr(
        "group", "id", "core_weight - weight AS n_links"
    )
    by_tile = tiles(with_core_flag, F.lit(1), ~F.col("in_core"), _TILE_ROWS).groupBy(
        "group", "query_block", "index_block"
    )
    tile_counts = by_tile.applyInArrow(
        count_tile_links, "group bigint, id bigint, n_links bigint"
    )
    return (
        core_counts.union(tile_counts)
        .groupBy("group", "id")
        .agg(F.sum("n_links").alias("n_links"))
    )
