"""Contract tests for all row-wise operators on edge-case input."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import edge_case_texts, collect_sorted_by_id, documents
from tests.support import physical_plan, collect_rows, session_settings
from txrisk.llm.bpe import encode_documents
from txrisk.llm.frames import stratified_sample
from txrisk.llm.language import identify_language
from txrisk.llm.licenses import scan_licenses
from txrisk.llm.quality import score_quality
from txrisk.llm.repetition import apply_repetition_rules
from txrisk.llm.toxicity import score_toxicity

OPERATORS = {
    "language": (identify_language, "language_model"),
    "licenses": (scan_licenses,),
    "toxicity": (score_toxicity, "toxicity_model"),
    "bpe": (encode_documents, "vocabulary"),
    "repetition": (apply_repetition_rules,),
    "quality": (score_quality, "quality_model"),
}


@pytest.fixture(params=OPERATORS)
def operator(request):
    transform, *fixture_names = OPERATORS[request.param]
    return lambda docs, **options: transform(
        docs, *map(request.getfixturevalue, fixture_names), **options
    )


def test_every_row_gets_a_result_that_depends_only_on_its_text(spark, operator):
    texts = edge_case_texts()
    batched = collect_sorted_by_id(operator(documents(spark, texts)))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        unbatched = collect_sorted_by_id(operator(documents(spark, texts)))
    assert [row.doc_id for row in batched] == list(range(len(texts)))
    for row, unbatched_row in zip(batched, unbatched, strict=True):
        assert None not in row and 0 <= row.asDict().get("score", 0) <= 1
        assert [
            pytest.approx(value) if isinstance(value, float) else value for value in row
        ] == list(unbatched_row)
    assert batched[0][1:] == batched[1][1:] and unbatched[5][1:] == unbatched[6][1:]


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark, operator):
    baseline_df = operator(documents(spark, ["some words"]))
    output_cols = baseline_df.columns[2:]
    passthrough_cols = {"doc_id": None, "text": 1, "_measures": 2, "odd.`name": 3}
    colliding_cols = [F.lit("stale").alias(name.upper()) for name in output_cols]
    df = spark.range(2).select(
        *[
            F.lit(value).cast("int").alias(name)
            for name, value in passthrough_cols.items()
        ],
        *colliding_cols,
        F.lit("some words").alias("body.text"),
    )
    result = operator(df, text_col="body.text")
    assert result.columns == [*passthrough_cols, "body.text", *output_cols]
    assert (
        list(map(tuple, result.collect()))
        == [(*passthrough_cols.values(), *baseline_df.first()[1:])] * 2
    )


def test_handles_empty_input_and_does_not_shuffle(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    assert "Exchange" not in physical_plan(operator(documents(spark, ["text"])))


def test_invalid_utf8_bytes_are_treated_as_replacement_characters(spark, operator):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'6120FF2062') AS text"
    )
    assert collect_sorted_by_id(operator(malformed_df)) == collect_sorted_by_id(
        operator(documents(spark, ["a � b"]))
    )


def test_stratified_sample_is_capped_per_label_and_ignores_duplicates_and_partitioning(
    spark,
):
    df = spark.range(3_000).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "if(id < 5, 'rare', nullif(id % 3, 0) || '') AS kind",
    )
    duplicated_df = df.union(df).repartition(5)
    sample, resampled = (
        sorted(
            collect_rows(
                stratified_sample(docs, docs, F.col("kind"), 40, "doc_id", "text")
            )
        )
        for docs in (df, duplicated_df)
    )
    assert sample == resampled and all(
        text == str(doc_id) for doc_id, _, text in sample
    )
    assert (
        sorted(label for _, label, _ in sample)
        == ["1"] * 40 + ["2"] * 40 + ["rare"] * 5
    )
