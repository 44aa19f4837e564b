"""Test the subset-sum solver against brute force, and packed sequences against their input documents."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_texts, documents, generate_text
from tests.support import assert_same_rows
from txrisk.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_chunks,
    plan_sequences,
)


def assert_contiguous_packing(packed_df, capacity):
    chunks_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    end_offsets = chunks_pdf.groupby("sequence_id").length.cumsum()
    assert (
        chunks_pdf.offset + chunks_pdf.length == end_offsets
    ).all() and end_offsets.max() <= capacity
    assert chunks_pdf.sequence_id.unique().tolist() == list(
        range(chunks_pdf.sequence_id.nunique())
    )
    return chunks_pdf.sequence_id.nunique()


def count_best_fit_sequences(packed_df, capacity):
    """Return the number of sequences used by best-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(packed_df.toPandas().length, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def test_subset_sum_solution_is_optimal():
    rng = Random(8)
    for _ in range(300):
        lengths, capacity = rng.choices(range(1, 25), k=rng.randint(1, 9)), rng.randint(
            0, 60
        )
        solution = solve_subset_sum(sorted(set(lengths)), Counter(lengths), capacity)
        totals = {
            sum(subset)
            for size in range(len(lengths) + 1)
            for subset in combinations(lengths, size)
        }
        assert solution <= Counter(lengths) and sum(solution.elements()) == max(
            totals & set(range(capacity + 1))
        )


@pytest.mark.parametrize(
    ("histogram", "capacity", "fewest"),
    [
        ({5: 1, 4: 2, 3: 1, 2: 2}, 10, 2),
        ({7: 5, 2: 5}, 10, 5),
        ({4096: 10**10, 3000: 10**9, 1000: 10**9, 32: 3 * 10**9}, 4096, 11 * 10**9),
    ],
    ids=[
        "greedy needs three",
        "short pieces must not be used up",
        "billions of pieces",
    ],
)
def test_plan_packs_all_chunks_into_fewest_sequences(histogram, capacity, fewest):
    plan = plan_sequences(histogram, capacity)
    assert {
        length: sum(pattern[length] * repeats for pattern, repeats in plan)
        for length in histogram
    } == histogram
    assert sum(repeats for _, repeats in plan) == fewest


def test_plan_meets_lower_bound_with_skewed_chunk_lengths():
    rng = Random(3)
    histogram = Counter(
        int(rng.lognormvariate(4.5, 1)) % 512 + 1 for _ in range(6_000)
    ) + Counter({188: 3_000})
    assert sum(repeats for _, repeats in plan_sequences(histogram, 512)) == -(
        -sum(histogram.elements()) // 512
    )


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    rng, capacity = Random(9), 128
    texts = [
        *edge_case_texts(),
        "a " * 126,
        "a " * 127,
        "a " * 128,
        *[generate_text(rng, rng.randint(1, 60)) for _ in range(200)],
    ]
    expected = [
        [*ids, 1]
        for ids in vocabulary.encode(
            pa.array([text or "" for text in texts])
        ).to_pylist()
    ]
    docs = documents(spark, texts).withColumns(
        {"piece": F.lit("clash"), "pieces": F.lit(None), "length": F.lit(-1)}
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, vocabulary, capacity, end_id=1), capacity
    )
    assert assert_contiguous_packing(packed_df, capacity) <= count_best_fit_sequences(
        packed_df, capacity
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for chunk in packed_df.orderBy("doc_id", "piece").collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.start == capacity * chunk.piece == len(restored[chunk.doc_id])
        spans = zip(
            sequence.doc_ids,
            pairwise([*sequence.offsets, sequence.n_tokens]),
            strict=True,
        )
        assert (chunk.doc_id, (chunk.offset, chunk.offset + chunk.length)) in spans
        restored[chunk.doc_id] += np.frombuffer(sequence.ids, "<u4")[chunk.offset :][
            : chunk.length
        ].tolist()
    assert restored == expected


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_lengths_null_keys_duplicate_rows_and_column_name_collisions(
    spark,
):
    chunks_df = spark.range(6_000).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id",
        "0 AS piece",
        "if(id < 4000, 30, id DIV 2 % 20 + 1) AS length",
        "'x' AS offset",
        "1 AS _rank",
    )
    packed_df = pack_chunks(chunks_df, 100)
    assert assert_contiguous_packing(packed_df, 100) < count_best_fit_sequences(
        packed_df, 100
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), chunks_df.drop("offset"))
    assert_same_rows(packed_df, pack_chunks(chunks_df.repartition(3), 100))


def test_accepts_empty_input_and_rejects_invalid_chunk_lengths(spark, vocabulary):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), vocabulary, 8, end_id=1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            spark.range(10).selectExpr(
                "id AS doc_id", "0 AS piece", "nullif(id, 4) AS length"
            ),
            8,
        )
