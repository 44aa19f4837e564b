"""From raw documents to a plan of packed training sequences, in four stages.

Each stage takes (spark, docs, sf_dir), and its output is written to Parquet before the next stage reads it.
Models are trained on the tables in `sf_dir`. The three filter stages preserve their input columns,
regardless of names and values. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.jaccard import drop_near_duplicates
from txrisk.llm.language import UNDETERMINED, fit_language_model, identify_language
from txrisk.llm.quality import fit_quality_model, score_quality
from txrisk.llm.queries import packing_manifest
from txrisk.session import session_builder, repartition_small_scan
from txrisk.sources.scratch import resolve_output_dir
from txrisk.sources.tables import table_path, write_parquet

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has a language score below `MIN_LANGUAGE_SCORE`.

    The threshold is inclusive. Duplicate rows are kept or dropped together, and the input `lang` may be null.
    """
    model = fit_language_model(spark.read.parquet(table_path(sf_dir, "documents")))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _apply_filter_stage(docs, lambda df: identify_language(df, model), is_known)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Null text is scored as empty; duplicates get the same score."""
    model = fit_quality_model(
        *(
            spark.read.parquet(table_path(sf_dir, table))
            for table in ("documents", "labels")
        )
    )
    return _apply_filter_stage(
        docs, lambda df: score_quality(df, model), F.col("predicted") == 1
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Rows with no words or a null ID are kept."""
    return drop_near_duplicates(repartition_small_scan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences. Null or empty text takes one token."""
    return packing_manifest(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, writing each to a new subdirectory of `output_dir` or the shared directory."""
    base_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the stages' results"
    )
    args = parser.parse_args()
    with session_builder("CorpusPipeline").getOrCreate() as spark:
        run(spark, args.data_dir, args.output)


def _apply_filter_stage(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on the columns added by `score_fn`, temporarily aliasing input columns to avoid name collisions."""
    aliases = [
        "text" if name.lower() == "text" else f"given_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        score_fn(repartition_small_scan(docs).toDF(*aliases))
        .filter(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    main()
