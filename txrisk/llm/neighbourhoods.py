"""Group a corpus into small candidate groups (neighbourhoods) so that every similar pair shares a group.

Posting lists for all shingles are built across the cluster, and each is labelled with its minimum document
id, called its hub. Grouping uses prefix filtering: with shingles ordered by ascending posting list length,
the entire overlap of two similar documents lies at or after their first shared shingle. A document is
therefore only assigned to the hubs of its rarest shared shingles. Mostly unique documents get no group, and
boilerplate only groups documents that contain little else.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from txrisk.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    mix_hash,
)
from txrisk.llm.shingles import ShingleSets
from txrisk.llm.text import slices

SHARED_KEYS_TYPE = "array<struct<key: bigint, n_documents: bigint>>"

# Posting lists are keyed by the high bits of the shingle hash. Collisions merge lists but never drop a pair.
_KEY_BITS = 48
_POSTINGS_PER_BUCKET = 1_000_000
# Minimum occurrences within one batch for a key to qualify as frequent, and the cap on frequent keys.
_MIN_REPEATS, _MAX_FREQUENT_KEYS = 4, 250_000
_SLICE_BYTES = 4 << 20
_BLOCK_SCHEMA = "bucket int, block binary"


class FrequentKeys(NamedTuple):
    """Sorted hot keys with precomputed ranks and hubs, so their posting lists are never shuffled to a single task."""

    keys: np.ndarray
    ranks: np.ndarray
    hubs: np.ndarray

    @classmethod
    def among(cls, profiles: DataFrame) -> FrequentKeys:
        """Select the most frequent keys from `repeats` to reduce skew. The selection does not affect the pairs found."""
        by_key = profiles.select("id", F.inline("repeats")).groupBy("key")
        totals = by_key.agg(
            F.sum("n_documents").alias("n"), F.zeroifnull(F.min("id")).alias("hub")
        )
        top = (
            totals.orderBy(F.desc("n"), "key")
            .limit(_MAX_FREQUENT_KEYS)
            .toArrow()
            .sort_by("key")
        )
        return cls(
            top["key"].to_numpy(),
            top["n"].to_numpy() + (1 << _KEY_BITS),
            top["hub"].to_numpy(),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of which `keys` are frequent, and their indices in `self.keys`."""
        indices = np.searchsorted(self.keys, keys)
        is_frequent = np.append(self.keys, -1)[indices] == keys
        return is_frequent, indices[is_frequent]


def find_shared_keys_in_batch(sets: ShingleSets) -> pa.ListArray:
    """Return the keys shared by several sets in a batch, with counts, listed under the first set containing each."""
    order = np.argsort(sets.hashes)
    keys = _hashes_to_keys(sets.hashes[order])
    runs = run_offsets(keys)
    repeated = np.flatnonzero(np.diff(runs) >= _MIN_REPEATS)
    first_rows = np.minimum.reduceat(
        offsets_to_row_indices(sets.offsets)[order], runs[:-1]
    )[repeated]
    repeated = repeated[np.argsort(first_rows)]
    entries = pa.StructArray.from_arrays(
        [keys[runs[repeated]], np.diff(runs)[repeated]], ["key", "n_documents"]
    )
    return make_list_array(
        lengths_to_offsets(np.bincount(first_rows, None, len(sets.sizes))), entries
    )


def find_neighbourhoods(
    texts: DataFrame,
    profiles: DataFrame,
    target_docs: DataFrame,
    n_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Assign `target_docs` (`id`, `size`) to neighbourhoods (`group`), with an upper bound on overlap (`reach`).

    `texts` has `id` and `text`, and the materialized `profiles` have each text's `id`, `size` and `repeats`.
    Postings are shuffled in compressed blocks at about six bytes per posting, in enough buckets to bound task memory.
    """
    (n_postings,) = profiles.agg(F.zeroifnull(F.sum("size"))).first()
    n_buckets = max(
        math.ceil(n_postings / _POSTINGS_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    frequent = FrequentKeys.among(profiles)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket each posting by key, or by document id if the key is frequent."""
        for batch in batches:
            batch_texts = batch["text"].cast(pa.string())
            for rows in slices(batch_texts, _SLICE_BYTES):
                sets = ShingleSets.of_texts(batch_texts[rows], n_words)
                order = np.argsort(sets.hashes)
                keys = _hashes_to_keys(sets.hashes[order])
                ids = np.repeat(batch["id"][rows].to_numpy(), sets.sizes)[order]
                buckets, (is_frequent, _) = keys // (
                    (1 << _KEY_BITS) // n_buckets + 1
                ), frequent.find(keys)
                buckets[is_frequent] = _assign_document_buckets(
                    ids[is_frequent], n_buckets
                )
                yield _encode_blocks(buckets, keys, ids)

    def count_shared_shingles(blocks: pa.Table) -> pa.Table:
        """Count each document's shingles in shared posting lists, grouped by rank and hub."""
        keys, ids = _decode_blocks(blocks, 2)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        runs = run_offsets(keys)
        ranks = np.diff(runs)
        hubs = np.minimum.reduceat(ids, runs[:-1])
        is_frequent, indices = frequent.find(keys[runs[:-1]])
        ranks[is_frequent], hubs[is_frequent] = (
            frequent.ranks[indices],
            frequent.hubs[indices],
        )
        list_indices = offsets_to_row_indices(runs)
        shared = np.flatnonzero((ranks > 1)[list_indices])
        records = np.stack(
            [ids[shared], ranks[list_indices[shared]], hubs[list_indices[shared]]]
        )
        records = records[:, np.lexsort(records[::-1])]
        group_offsets = run_offsets(*records)
        records = records[:, group_offsets[:-1]]
        return pa.table(
            _encode_blocks(
                _assign_document_buckets(records[0], n_buckets),
                *records,
                np.diff(group_offsets),
            )
        )

    def select_hubs(blocks: pa.Table, documents: pa.Table) -> pa.Table:
        records = _decode_blocks(blocks, 4)
        ids, _, hubs, counts = records[:, np.lexsort(records[2::-1])]
        prefix_sums = lengths_to_offsets(counts)
        doc_offsets = run_offsets(ids)
        max_overlap = (
            np.repeat(prefix_sums[doc_offsets[1:]], np.diff(doc_offsets))
            - prefix_sums[:-1]
        )
        run_starts = run_offsets(ids, hubs)[:-1]
        candidates = pa.table(
            {
                "group": hubs[run_starts],
                "id": ids[run_starts],
                "reach": max_overlap[run_starts],
            }
        )
        candidates = candidates.join(
            documents.select(["id", "size"]), "id", join_type="inner", use_threads=False
        )
        meets_threshold = (
            candidates["reach"].to_numpy() * threshold.denominator
            >= candidates["size"].to_numpy() * threshold.numerator
        )
        by_member = candidates.filter(meets_threshold).group_by(
            ["group", "id"], use_threads=False
        )
        members = by_member.aggregate([("size", "min"), ("reach", "max")])
        return members.rename_columns({"size_min": "size", "reach_max": "reach"})

    def assign_buckets(ids: pa.Array) -> pa.Array:
        return pa.array(_assign_document_buckets(ids.to_numpy(), n_buckets))

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_buckets, F.col("bucket")).groupBy("bucket")

    shared_counts = group_by_bucket(
        texts.mapInArrow(emit_postings, _BLOCK_SCHEMA)
    ).applyInArrow(count_shared_shingles, _BLOCK_SCHEMA)
    documents = target_docs.select(
        "id", "size", F.arrow_udf(assign_buckets, "int")("id").alias("bucket")
    )
    cogrouped = group_by_bucket(shared_counts).cogroup(group_by_bucket(documents))
    return cogrouped.applyInArrow(
        select_hubs, "group bigint, id bigint, size bigint, reach bigint"
    )


def _hashes_to_keys(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _KEY_BITS)).view(np.int64)


def _assign_document_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix_hash(ids) % np.uint64(n_buckets)).astype(np.int32)


def _encode_blocks(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Encode one byte-shuffled, compressed block per bucket. The first column is delta-encoded and should be sorted."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    values = np.stack([values[order] for values in columns])
    runs = run_offsets(buckets)
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = []
    for start, end in pairwise(runs.tolist()):
        block = values[:, start:end].copy()
        block[0, 1:] = np.diff(block[0])
        blocks.append(
            compress(
                block.view(np.uint8)
                .reshape(len(columns), -1, 8)
                .swapaxes(1, 2)
                .tobytes()
            )
        )
    return pa.record_batch(
        {
            "bucket": buckets[runs[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _decode_blocks(blocks: pa.Table, n_columns: int) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [np.empty((n_columns, 0), np.int64)]
    for block in blocks["block"].to_pylist():
        byte_planes = np.frombuffer(decompress(block), np.uint8).reshape(
            n_columns, 8, -1
        )
        values = byte_planes.swapaxes(1, 2).copy().view(np.int64)[:, :, 0]
        values[0] = values[0].cumsum()
        parts.append(values)
    return np.hstack(parts)
