"""Run each operator with production settings on a data directory's `documents`, `labels` or `embeddings` table.

Operators that train a model hold out one fold of the ids and flag it in the output, so the result can also
be used to evaluate the model on unseen documents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.bpe import WordBpe, encode_documents
from txrisk.llm.embeddings import find_near_duplicate_vectors
from txrisk.llm.jaccard import JaccardJoin
from txrisk.llm.language import fit_language_model, identify_language
from txrisk.llm.licenses import format_match_labels, scan_licenses
from txrisk.llm.packing import tokenize_and_chunk, pack_chunks
from txrisk.llm.quality import fit_quality_model, score_quality
from txrisk.llm.repetition import apply_repetition_rules
from txrisk.llm.sharding import assign_shards
from txrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from txrisk.session import repartition_small_scan
from txrisk.sources.tables import table_path

N_SHARDS = 8
VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Held-out folds, as (number of folds, fold index).
LANGUAGE_FOLD = (4, 2)
TOXICITY_FOLD = (5, 0)
QUALITY_FOLD = (3, 1)


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the decimal `doc_id` modulo `n_folds` is `fold`; reproducible outside Spark."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def read_training_labels(
    spark: SparkSession, data_dir: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    return _read_table(spark, data_dir, "labels").filter(~in_fold(*held_out_fold))


def load_production_vocabulary(tokenizer_dir: str | None = None) -> WordBpe:
    """Load the vocabulary from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    return WordBpe.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum in place of its token ids."""
    chunks_df = tokenize_and_chunk(
        docs, load_production_vocabulary(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_chunks(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that have a language label."""
    is_held_out = in_fold(*LANGUAGE_FOLD)
    model = fit_language_model(
        _read_table(spark, data_dir, "documents").filter(~is_held_out)
    )
    predictions_df = identify_language(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family_pred"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document names or quotes, with the count and position range of base phrase matches."""
    base_matches = F.filter("matches", lambda match: match.base)
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches.start_word).alias("first_word"),
        F.array_max(base_matches.start_word).alias("last_word"),
        format_match_labels(base_matches).alias("base_labels"),
        "labels",
        "score",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    model = fit_toxicity_model(
        _read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, TOXICITY_FOLD),
    )
    scored_df = score_toxicity(_read_texts(spark, data_dir), model)
    return scored_df.select(
        "doc_id", in_fold(*TOXICITY_FOLD).alias("held_out"), "score", "predicted"
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = encode_documents(
        _read_texts(spark, data_dir), load_production_vocabulary(), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9, its connected component and whether it is retained."""
    return find_near_duplicate_vectors(_read_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards balanced by row count. `size` is the text's byte length plus one separator.

    The shard key is a hash of the text, so duplicates are co-located as far as shard capacity allows.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metrics = {
        "size": F.octet_length(text_bytes).cast("bigint") + 1,
        "text_crc32": F.crc32(text_bytes),
    }
    keyed_df = _read_table(spark, data_dir, "documents").withColumns(
        {**metrics, "key": F.xxhash64(text_bytes)}
    )
    return assign_shards(
        keyed_df.select("doc_id", *metrics, "key"), N_SHARDS, "key", ["doc_id"]
    ).select(
        "doc_id",
        *metrics,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metrics_df = apply_repetition_rules(_read_texts(spark, data_dir)).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics_df.select(*leading_cols, *metrics_df.drop(*leading_cols).columns)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 4,096-token training sequences."""
    return packing_manifest(_read_texts(spark, data_dir))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.75 over five-word shingles."""
    return JaccardJoin(_read_texts(spark, data_dir)).components()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labelled documents."""
    model = fit_quality_model(
        _read_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir, QUALITY_FOLD),
    )
    scored_df = score_quality(_read_texts(spark, data_dir), model)
    return scored_df.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", "predicted"
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
