"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

1. Deduplicate documents with identical shingle sets, using the minimum id as the representative.
2. Group the representatives with `txrisk.llm.neighbourhoods` so that every similar pair shares a group.
3. In each task, index one neighbourhood (or a bounded block of a large one) and probe the index with
   `txrisk.llm.divide_skip` to find pairs with the minimum overlap implied by the threshold.

Connected components only need a spanning set of edges. That search skips documents already in the
query's component, so its cost is linear in the size of a near-duplicate cluster.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.divide_skip import InvertedIndex
from txrisk.llm.frames import column, filter_by_ids, tiles
from txrisk.llm.neighbourhoods import (
    SHARED_KEYS_TYPE,
    find_neighbourhoods,
    find_shared_keys_in_batch,
)
from txrisk.llm.shingles import ShingleSets
from txrisk.llm.text import TextMetrics, with_text_metrics, sanitize_text
from txrisk.operators.components import connected_components_by_min_node
from txrisk.operators.joins import Lookup
from txrisk.sources.scratch import materialize

# Minimum weight per document, so a block's row count is bounded as well as its shingle count.
_MIN_SHINGLES_PER_ROW = 128
# First-pass block size: large enough to connect a cluster, small enough to spread it across many tasks.
_MEMBERS_PER_FIRST_BLOCK = 32
_LINK_COLUMNS = ("a", "b", "n_shared", "n_either")


class JaccardJoin:
    """Match documents whose sets of `n_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A text with fewer than
    `n_words` words is a single shingle. Rows with a null text, no words or a null integer id never match.
    Rows with the same id are treated as one document, which can match on any of its texts. Other columns
    are ignored regardless of name, and empty input produces empty results.

    `docs` is scanned three times and is only fully shuffled if millions of documents have a neighbour.
    `block_shingles` limits the index size per task and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        n_words: int = 5,
        id_col: str = "doc_id",
        text_col: str = "text",
        block_shingles: int = 200_000,
    ):
        if not (0 < threshold <= 1 and n_words > 0):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_shingles = block_shingles

        def compute_profiles(texts: pa.StringArray) -> TextMetrics:
            sets = ShingleSets.of_texts(texts, n_words)
            return {
                "size": sets.sizes,
                "fingerprint": sets.fingerprints(),
                "repeats": find_shared_keys_in_batch(sets),
            }

        def serialize_shingles(texts: pa.StringArray) -> TextMetrics:
            return {"shingles": ShingleSets.of_texts(texts, n_words).pack()}

        texts = docs.select(
            column(id_col).cast("bigint").alias("id"),
            sanitize_text(text_col).alias("text"),
        )
        schema = f"size bigint, fingerprint string, repeats {SHARED_KEYS_TYPE}"
        profiles = materialize(
            with_text_metrics(texts, F.col("text"), compute_profiles, schema).drop(
                "text"
            )
        )
        self._classes = _group_exact_duplicates(profiles)

        texts = texts.filter("id IS NOT NULL")
        representatives = self._classes.filter("id = representative AND size > 0")
        neighbourhoods = find_neighbourhoods(
            texts, profiles, representatives, n_words, self._threshold
        )
        self._members = self._with_blocks(neighbourhoods)
        candidates = filter_by_ids(texts, "id", self._members.select("id"), "left_semi")
        self._sets = materialize(
            with_text_metrics(
                candidates, F.col("text"), serialize_shingles, "shingles binary"
            ).drop("text")
        )

    def membership(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and the `representative_id` for its exact shingle set."""
        return self._classes.toDF("doc_id", "n_shingles", "representative_id")

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives, with `doc_id` < `other_id`, and their `similarity`.

        Output is quadratic in the size of a near-duplicate cluster. Use `components` unless you need the pairs.
        """
        all_tiles = tiles(
            self._members.select("group", "id", "size"),
            _row_weight(),
            F.lit(True),
            self._block_shingles,
        )
        edges = self._search(
            all_tiles.withColumn("component", F.col("id")), spanning=False
        )
        scored_pairs = edges.groupBy("a", "b").agg(
            F.max(F.col("n_shared") / F.col("n_either"))
        )
        return scored_pairs.toDF("doc_id", "other_id", "similarity")

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id` (its connected component's minimum id)."""
        duplicate_edges = self._classes.selectExpr("id AS a", "representative AS b")
        components = connected_components_by_min_node(
            duplicate_edges.union(
                self._search(self._own_blocks(), spanning=True).select("a", "b")
            )
        )
        if (
            not (multi_block_members := self._unsettled(components))
            .filter("is_stray")
            .isEmpty()
        ):
            cross_block_tiles = tiles(
                multi_block_members,
                _row_weight(),
                F.col("is_stray"),
                self._block_shingles,
            )
            missing_edges = self._search(cross_block_tiles, spanning=True).select(
                "a", "b"
            )
            components = connected_components_by_min_node(
                missing_edges.union(components)
            )
        assignments = self._classes.join(
            components, F.col("id") == F.col("node"), "left"
        )
        return assignments.selectExpr(
            "id AS doc_id",
            "size AS n_shingles",
            "coalesce(component, id) AS component_id",
        )

    def _with_blocks(self, neighbourhoods: DataFrame) -> DataFrame:
        """Keep members that could match their neighbourhood's smallest set, adding its id as `anchor`, and `n_blocks`."""
        members = materialize(neighbourhoods)
        blocks_by_weight = F.sum(_row_weight()) / self._block_shingles
        blocks_by_count = F.count("*") / _MEMBERS_PER_FIRST_BLOCK
        group_stats = members.groupBy("group").agg(
            F.count("*").alias("n_members"),
            F.min("size").alias("smallest"),
            F.min_by("id", "size").alias("anchor"),
            F.ceil(F.greatest(blocks_by_weight, blocks_by_count)).alias("n_blocks"),
        )
        with_stats = Lookup(group_stats.filter("n_members > 1"), ["group"]).join(
            members
        )
        numerator, denominator = self._threshold.as_integer_ratio()
        candidates = with_stats.filter(
            F.col("reach") * (numerator + denominator)
            >= (F.col("size") + F.col("smallest")) * numerator
        )
        return materialize(
            candidates.select("group", "id", "size", "anchor", "n_blocks")
        )

    def _own_blocks(self) -> DataFrame:
        """Hash each member to up to two blocks and replicate the anchor to all, so a neighbourhood's blocks overlap."""
        hashed_blocks = F.array_distinct(
            F.array(
                *[
                    F.pmod(F.xxhash64(F.lit(salt), "id"), "n_blocks")
                    for salt in range(2)
                ]
            )
        )
        blocks = F.when(
            F.col("id") == F.col("anchor"), F.expr("sequence(0L, n_blocks - 1)")
        ).otherwise(hashed_blocks)
        assignments = self._members.select(
            "group", "id", F.explode(blocks).alias("index_block")
        )
        return assignments.selectExpr(
            "*",
            "index_block AS query_block",
            "id AS component",
            "boolean(NULL) AS is_query",
        )

    def _unsettled(self, components: DataFrame) -> DataFrame:
        """Return members of multi-block neighbourhoods, with `is_stray` set for those outside the largest component.

        Every missing edge has a flagged endpoint, so only flagged members need to probe the other blocks.
        """
        multi_block_members = self._members.filter("n_blocks > 1").join(
            components, F.col("id") == F.col("node"), "left"
        )
        members = materialize(
            multi_block_members.selectExpr(
                "group", "id", "size", "coalesce(component, id) AS component"
            )
        )
        sizes = members.groupBy("group", "component").count()
        largest = sizes.groupBy("group").agg(
            F.max_by("component", "count").alias("largest")
        )
        return (
            Lookup(largest, ["group"])
            .join(members)
            .withColumn("is_stray", F.col("component") != F.col("largest"))
        )

    def _search(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold
        by_tile = assignments.join(self._sets, "id").groupBy(
            "group", "query_block", "index_block"
        )
        schema = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
        return by_tile.applyInArrow(
            lambda tile: _search_tile(tile, threshold, spanning), schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each `JaccardJoin` component, preserving all columns.

    Rows with no words or a null id never match and are retained. Rows sharing a retained id are deduplicated.
    """
    components = (
        JaccardJoin(docs, threshold, n_words, id_col, text_col)
        .components()
        .filter("doc_id IS NOT NULL")
    )
    id_counts = components.groupBy(
        "doc_id", F.expr("doc_id = component_id").alias("is_first")
    ).count()
    duplicates = materialize(id_counts.filter("NOT is_first OR count > 1"))
    unique_docs = filter_by_ids(docs, id_col, duplicates.select("doc_id"), "left_anti")
    if (repeated_ids := duplicates.filter("is_first").select("doc_id")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, id_col, repeated_ids, "left_semi").dropDuplicates([id_col])
    )


def _row_weight() -> Column:
    return F.greatest("size", F.lit(_MIN_SHINGLES_PER_ROW))


def _group_exact_duplicates(profiles: DataFrame) -> DataFrame:
    by_fingerprint = (
        profiles.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.count("id").alias("n"))
    )
    joined = Lookup(by_fingerprint.filter("n > 1"), ["fingerprint"]).join(
        profiles.drop("repeats"), "left"
    )
    return materialize(
        joined.selectExpr(
            "id", "size", "nvl2(id, coalesce(first, id), NULL) AS representative"
        )
    )


def _search_tile(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Match a tile's query rows against its candidate rows. A row with a null `is_query` acts as both.

    If `spanning` is set, only return edges that merge two components. Rows are processed in ascending set
    size, because smaller sets require less overlap.
    """
    tile = tile.take(
        np.argsort(ShingleSets.unpack(tile["shingles"].combine_chunks()).sizes)
    )
    sets = ShingleSets.unpack(tile["shingles"].combine_chunks())
    ids = tile["id"].to_numpy()
    sizes = sets.sizes
    components = tile["component"].to_numpy().copy()
    is_query = tile["is_query"].fill_null(True).to_numpy()
    is_candidate = ~tile["is_query"].fill_null(False).to_numpy()
    numerator, denominator = threshold.as_integer_ratio()
    index = InvertedIndex(sets)
    edges = []
    for query in np.flatnonzero(is_query & (sizes > 0)):
        search_mask = is_candidate & (
            components != components[query] if spanning else ids > ids[query]
        )
        if is_candidate[query]:
            search_mask[query:] = False
        min_overlap = -(
            -numerator * (sizes + sizes[query]) // (numerator + denominator)
        )
        for match, overlap in index.search(query, min_overlap, search_mask):
            edges.append(
                (ids[query], ids[match], overlap, sizes[query] + sizes[match] - overlap)
            )
            if spanning:
                merge_mask = components == components[match]
                components[merge_mask], search_mask[merge_mask] = (
                    components[query],
                    False,
                )
    return pa.table(
        dict(
            zip(_LINK_COLUMNS, np.array(edges, np.int64).reshape(-1, 4).T, strict=True)
        )
    )
