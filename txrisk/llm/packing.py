"""Pack documents into training sequences by minimum bin slack, splitting only those longer than a sequence.

Sequences are filled one at a time. For each, a subset-sum search over the remaining chunk lengths finds
and removes the combination with the least slack (Gupta and Ho, 1999). Chunks of equal length are
interchangeable, so the search only needs a length histogram, whose size is bounded by the sequence
length. This lets a corpus of any size be packed as a single problem, with each chunk assigned a position
by its rank among chunks of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.arrays import make_list_array, lengths_to_offsets, concat_ranges
from txrisk.llm.bpe import BATCH_BYTES, ID_TYPE, Vocabulary, pack_ids
from txrisk.llm.frames import column, rank_within_groups, unique_column_name
from txrisk.llm.text import TextMetrics, with_text_metrics, sanitize_text
from txrisk.sources.scratch import materialize
from txrisk.sources.tables import create_local_dataframe

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, per_sequence bigint, first_sequence bigint, offset bigint"


class PackingPattern(NamedTuple):
    """Chunk counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: Counter[int]
    repeats: int


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `max_tokens` tokens.

    Returns `doc_id`, `piece` (zero-based chunk index), `start`, `length` and `ids`. Other columns are ignored
    regardless of name. A null or empty text yields one chunk containing only `end_id`. All rows are processed,
    including those with null or duplicate ids.
    """

    def chunk_batch(texts: pa.StringArray) -> TextMetrics:
        encoded = vocabulary.encode(texts)
        ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        doc_offsets = encoded.offsets.to_numpy() + np.arange(len(texts) + 1)
        n_chunks = -(-np.diff(doc_offsets) // max_tokens)
        starts = np.repeat(doc_offsets[:-1], n_chunks) + max_tokens * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        return {
            "pieces": make_list_array(
                lengths_to_offsets(n_chunks), pack_ids(ids, np.append(starts, len(ids)))
            )
        }

    texts = docs.select(column(id_col).alias("doc_id"), column(text_col).alias("text"))
    chunks = with_text_metrics(
        texts, sanitize_text("text"), chunk_batch, "pieces array<binary>", BATCH_BYTES
    )
    return chunks.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_tokens}L AS start",
        f"octet_length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


def pack_chunks(
    chunks: DataFrame, max_tokens: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add `sequence_id` and `offset` (both contiguous from 0) to chunks with a `length` from 1 to `max_tokens`.

    Any number of equal-length chunks are assigned in a deterministic pseudo-random order of `key_cols`, so
    the result does not depend on partitioning. Duplicate rows and rows with null keys each get a position.
    Other columns pass through unless their names collide with the two output columns. Empty input produces
    empty output, and a null or out-of-range length raises `ValueError`. Sequences with the same pattern have
    consecutive ids, so shard or shuffle them.
    """
    rank_col = unique_column_name(chunks, "rank")
    placement_col = unique_column_name(chunks, "place")
    materialized = materialize(chunks)
    length = F.col("length")
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, max_tokens), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_tokens}"
        )
    placements = create_local_dataframe(
        chunks.sparkSession,
        _iter_placements(plan_sequences(histogram, max_tokens)),
        _PLACEMENT_SCHEMA,
    )

    relative_rank = F.col(rank_col) - F.col(placement_col).first_rank
    placement = F.col(placement_col)
    joined = rank_within_groups(
        materialized, length, histogram, [column(name) for name in key_cols], rank_col
    ).join(
        F.broadcast(placements.select(F.struct("*").alias(placement_col))),
        (length == placement.length) & relative_rank.between(0, placement.n_pieces - 1),
    )
    output_cols = {
        "sequence_id": placement.first_sequence
        + F.floor(relative_rank / placement.per_sequence),
        "offset": placement.offset + relative_rank % placement.per_sequence * length,
    }
    return (
        joined.drop(*output_cols).withColumns(output_cols).drop(rank_col, placement_col)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with `ids`, `n_tokens`, and per-chunk `offsets` and `doc_ids` for attention masks."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
        "n_tokens",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover every chunk in a length histogram.

    Greedily minimizing slack can exhaust the short chunks and leave long ones that pack poorly. If the greedy
    plan misses the lower bound, the search is rerun with each sequence seeded with the longest remaining chunk
    (Fleszar and Hindi, 2002), and the plan with fewer sequences is returned.
    """

    def count_sequences(plan: list[PackingPattern]) -> int:
        return sum(pattern.repeats for pattern in plan)

    greedy_plan = list(_pack_minimum_slack(histogram, capacity, longest_first=False))
    if count_sequences(greedy_plan) == math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    ):
        return greedy_plan
    return min(
        greedy_plan,
        list(_pack_minimum_slack(histogram, capacity, longest_first=True)),
        key=count_sequences,
    )


def solve_subset_sum(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return chunk counts by length with the largest total not exceeding `capacity`. `lengths` must be ascending.

    Bit n of `reachable[i]` is set if some chunks of the i shortest lengths sum to n. Ties go to the combination
    with the longest chunks, which saves the short ones for filling later gaps.
    """
    reachable = [1]
    capacity_mask = (2 << capacity) - 1
    for length in lengths:
        totals = reachable[-1]
        if totals >> length == capacity_mask >> length:
            break
        for _ in range(min(available[length], capacity // length)):
            totals = (totals | totals << length) & capacity_mask
        reachable.append(totals)

    remaining, index, selected = reachable[-1].bit_length() - 1, len(lengths), Counter()
    while remaining:
        index = min(index, bisect_right(lengths, remaining)) - 1
        length, shorter_totals = (
            lengths[index],
            reachable[min(index, len(reachable) - 1)],
        )
        counts_desc = range(min(available[length], remaining // length), 0, -1)
        if count := next(
            (
                count
                for count in counts_desc
                if shorter_totals >> (remaining - count * length) & 1
            ),
            0,
        ):
            selected[length] = count
            remaining -= count * length
    return selected


def _pack_minimum_slack(
    histogram: Mapping[int, int], capacity: int, longest_first: bool
) -> Iterator[PackingPattern]:
    """Yield minimum-slack patterns, repeating each as many times as the available chunks allow.

    A pattern stays optimal while enough chunks remain. Exhausting it more than halves the count for one of its
    lengths, which limits the number of patterns to a small multiple of the number of distinct lengths.
    """
    available = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        if longest_first:
            longest = lengths[-1]
            available[longest] -= 1
            chunk_counts = Counter([longest]) + solve_subset_sum(
                lengths, available, capacity - longest
            )
            available[longest] += 1
        else:
            chunk_counts = solve_subset_sum(lengths, available, capacity)
        repeats = min(
            available[length] // count for length, count in chunk_counts.items()
        )
        for length, count in chunk_counts.items():
            available[length] -= repeats * count
            if not available[length]:
                lengths.remove(length)
        yield PackingPattern(chunk_counts, repeats)


def _iter_placements(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and chunk length, mapping a range of ranks to sequences and offsets."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for chunk_counts, repeats in plan:
        offset = 0
        for length, count in sorted(chunk_counts.items(), reverse=True):
            yield length, next_rank[
                length
            ], count * repeats, count, first_sequence, offset
            next_rank[length] += count * repeats
            offset += count * length
        first_sequence += repeats
