"""Find similar vector pairs with sorted-neighborhood passes over random-projection signatures.

Several passes share one range sort, which shuffles vectors quantized to int8. Quantization rotates a vector by
a known small angle (the `blur` column), so the triangle inequality classifies nearly every pair from the quantized
values alone. Only pairs within that error of the threshold are verified against the original vectors, so the
links match those of an exact comparison.

Each sort's links are checkpointed and its shuffle is cleaned up before the next one starts. A larger table needs
more passes, but neither shuffle storage per vector nor recomputation after an executor loss grows with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import from_bytes, make_list_array, run_offsets, get_utf8_buffers
from txrisk.llm.frames import filter_by_ids, checkpoint_and_clean_shuffle
from txrisk.operators.components import local_component_labels
from txrisk.sources.scratch import materialize

SIGNATURE_BITS = 62

_WINDOWS_PER_BLOCK = 8
# At one byte per component, this many passes shuffle about as much data as the float32 vectors would.
_PASSES_PER_SORT = 4
_MAX_QUANTIZED_VALUE = 127
# Added to every quantization error to cover its float32 storage and rounding in the angles it is compared with.
_QUANTIZATION_ERROR_MARGIN = 1e-6

# `sweep` identifies a (vector dimension, pass) combination.
_SORT_COLUMNS = ("sweep", "signature", "id")
_SIGNATURE_SCHEMA = "sweep bigint, signature bigint, id bigint, code binary, blur float"
_WINDOW_RESULT_SCHEMA = (
    f"link struct<a bigint, b bigint, is_sure boolean>, rim struct<{_SIGNATURE_SCHEMA}>"
)
_LINK_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64(), "is_sure": pa.bool_()})


def find_window_links(
    vectors_df: DataFrame, threshold: float, window: int, n_passes: int
) -> DataFrame:
    """Return links (a, b) connecting every pair that meets `threshold` and is within `window` ranks in any pass.

    `vectors_df` needs a unique `id` and a valid `vector`, and should be materialized. Ids break ties in the sort,
    so a frequent signature does not skew the partitions. Windows that cross range partitions are covered by a
    second scan over the boundary rows (the `rim` column), at most two windows from each partition.
    """
    scan_windows = partial(
        _scan_sliding_windows, max_angle=math.acos(threshold), window=window
    )

    def scan_partitions(partitioned_df: DataFrame) -> DataFrame:
        return checkpoint_and_clean_shuffle(
            partitioned_df.sortWithinPartitions(*_SORT_COLUMNS).mapInArrow(
                scan_windows, _WINDOW_RESULT_SCHEMA
            )
        )

    def run_pass_group(first_pass: int) -> DataFrame:
        compute_signatures = partial(
            _compute_signature_batches,
            passes=range(first_pass, min(first_pass + _PASSES_PER_SORT, n_passes)),
            n_passes=n_passes,
        )
        return scan_partitions(
            vectors_df.select("id", "vector")
            .mapInArrow(compute_signatures, _SIGNATURE_SCHEMA)
            .repartitionByRange(*_SORT_COLUMNS)
        )

    within_partition_df = reduce(
        DataFrame.union, map(run_pass_group, range(0, n_passes, _PASSES_PER_SORT))
    )
    cross_partition_df = scan_partitions(
        within_partition_df.filter("rim IS NOT NULL")
        .select("rim.*")
        .repartition("sweep")
    )
    links_df = (
        within_partition_df.union(cross_partition_df)
        .filter("link IS NOT NULL")
        .select("link.*")
    )

    borderline_df = materialize(links_df.filter("NOT is_sure").distinct())
    endpoint_vectors_df = filter_by_ids(
        vectors_df, "id", borderline_df.selectExpr("explode(array(a, b))"), "left_semi"
    )
    for endpoint in ("a", "b"):
        borderline_df = borderline_df.join(
            endpoint_vectors_df.selectExpr(
                f"id AS {endpoint}", f"vector AS vector_{endpoint}"
            ),
            endpoint,
        )
    verified_df = borderline_df.filter(
        cosine_similarity("vector_a", "vector_b") >= threshold
    )
    return (
        links_df.filter("is_sure").select("a", "b").union(verified_df.select("a", "b"))
    )


def cosine_similarity(vector_col: str, other_col: str) -> Column:
    """Return the double-precision cosine similarity of two valid vectors of equal dimension."""

    def compute_cosines(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        dims = left_vectors.value_lengths().to_numpy()
        cosines = np.zeros(len(left_vectors))
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            cosines[row_indices] = (
                unit_vectors(left_vectors.take(row_indices))
                * unit_vectors(right_vectors.take(row_indices))
            ).sum(axis=1)
        return pa.array(cosines)

    return F.arrow_udf(compute_cosines, "double")(vector_col, other_col)


def signature_prefixes(vector_col: str, passes: range, n_bits: int) -> Column:
    """Return the leading `n_bits` of a valid vector's sort signature for each pass."""

    def compute_prefixes(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        signatures = np.zeros((len(vectors), len(passes)), np.int64)
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            normalized = unit_vectors(vectors.take(row_indices))
            signatures[row_indices] = np.column_stack(
                [_compute_signatures(normalized, pass_index) for pass_index in passes]
            )
        return make_list_array(
            np.arange(len(vectors) + 1) * len(passes),
            signatures.ravel() >> (SIGNATURE_BITS - n_bits),
        )

    return F.arrow_udf(compute_prefixes, "array<bigint>")(vector_col)


def unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize valid vectors of equal dimension into matrix rows. Max-abs scaling first prevents overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return _l2_normalise(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_signatures(normalized: np.ndarray, pass_index: int) -> np.ndarray:
    hyperplanes = np.random.default_rng(pass_index).standard_normal(
        (normalized.shape[1], SIGNATURE_BITS)
    )
    return (normalized @ hyperplanes > 0) @ (1 << np.arange(SIGNATURE_BITS))


def _compute_signature_batches(
    batches: Iterator[pa.RecordBatch], passes: range, n_passes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per vector and pass with its signature, quantized components and angular quantization error."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(pa.array(dims == dim))
            normalized = unit_vectors(rows["vector"])
            quantized = np.rint(
                _MAX_QUANTIZED_VALUE
                * normalized
                / np.abs(normalized).max(axis=1, keepdims=True)
            )
            quantization_error = (
                2
                * np.arcsin(
                    np.linalg.norm(normalized - _l2_normalise(quantized), axis=1) / 2
                )
                + _QUANTIZATION_ERROR_MARGIN
            )
            quantized_columns = {
                "id": rows["id"],
                "code": from_bytes(
                    quantized.astype(np.int8),
                    np.arange(len(rows) + 1) * dim,
                    pa.binary(),
                ),
                "blur": quantization_error.astype(np.float32),
            }
            for pass_index in passes:
                sweep_ids = np.full(len(rows), dim * n_passes + pass_index)
                yield pa.record_batch(
                    {
                        "sweep": sweep_ids,
                        "signature": _compute_signatures(normalized, pass_index),
                        **quantized_columns,
                    }
                )


def _scan_sliding_windows(
    batches: Iterator[pa.RecordBatch], max_angle: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition in blocks, yielding its links and, as boundary rows, its first and last window."""

    def to_boundary_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"link": pa.nulls(len(rows), _LINK_TYPE), "rim": rows.to_struct_array()}
        )

    block_size = _WINDOWS_PER_BLOCK * window
    n_seen = 0
    overlap = []
    for block in (
        batch.slice(offset, block_size)
        for batch in batches
        for offset in range(0, len(batch), block_size)
    ):
        if n_seen < window:
            yield to_boundary_batch(block[: window - n_seen])
        n_seen += len(block)
        (buffered,) = (
            pa.Table.from_batches([*overlap, block]).combine_chunks().to_batches()
        )
        for start, end in pairwise(run_offsets(buffered["sweep"].to_numpy()).tolist()):
            if len(
                links := _find_candidate_links(buffered[start:end], max_angle, window)
            ):
                yield pa.record_batch(
                    {
                        "link": links,
                        "rim": pa.nulls(len(links), pa.struct(buffered.schema)),
                    }
                )
        overlap = [buffered[-window:]]
    if n_seen > window:
        yield to_boundary_batch(overlap[0][window - n_seen :])


def _find_candidate_links(
    rows: pa.RecordBatch, max_angle: float, window: int
) -> pa.StructArray:
    """Return a spanning forest of definite matches in one `sweep` slice, plus borderline pairs between components."""
    quantized = (
        get_utf8_buffers(rows["code"].cast(pa.binary()))[0]
        .view(np.int8)
        .reshape(len(rows), -1)
    )
    normalized = _l2_normalise(quantized.astype(np.float64))
    quantization_error = rows["blur"].to_numpy().astype(np.float64)
    min_cosine = math.cos(min(max_angle + 2 * quantization_error.max(), math.pi))
    definite_pairs, borderline_pairs = [], []
    for start in range(0, len(normalized), window):
        cosines = (
            normalized[start : start + window]
            @ normalized[start : start + 2 * window].T
        )
        left, right = np.nonzero(np.tril(np.triu(cosines >= min_cosine, 1), window))
        pairs = start + np.stack([left, right])
        excess_angle = np.arccos(cosines[left, right].clip(-1, 1)) - max_angle
        error_bound = quantization_error[pairs].sum(axis=0)
        definite_pairs.append(pairs[:, excess_angle < -error_bound])
        borderline_pairs.append(pairs[:, np.abs(excess_angle) <= error_bound])

    roots = local_component_labels(len(normalized), np.hstack(definite_pairs))
    borderline_pairs = np.hstack(borderline_pairs)
    non_roots = np.flatnonzero(roots != np.arange(len(normalized)))
    edges = np.hstack(
        [
            [non_roots, roots[non_roots]],
            borderline_pairs[
                :, roots[borderline_pairs[0]] != roots[borderline_pairs[1]]
            ],
        ]
    )
    is_definite = np.arange(edges.shape[1]) < len(non_roots)
    return pa.StructArray.from_arrays(
        [*rows["id"].to_numpy()[edges], is_definite], fields=list(_LINK_TYPE)
    )
