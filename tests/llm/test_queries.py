"""Integration tests for the built-in queries and the corpus pipeline on a realistic dataset."""

import hashlib
import math
import os
import re
import zlib
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import edge_case_texts, documents, generate_text
from tests.llm.test_embeddings import brute_force_duplicates
from tests.llm.test_jaccard import brute_force_components, shingles
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_repetition import reference_repetition_metrics
from tests.llm.test_sharding import assert_balanced_and_contiguous
from tests.support import collect_rows
from txrisk.llm import queries
from txrisk.sources.tables import table_path

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@pytest.fixture(scope="module")
def corpus(data_dir):
    """Return the documents joined with their labels, indexed by zero-based `doc_id`."""
    docs, labels = (
        pd.read_parquet(table_path(data_dir, name)) for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.mark.parametrize(
    ("query", "fold", "answer", "truth", "floor"),
    [
        (queries.document_languages, (4, 2), "lang_pred", "lang", 0.98),
        (queries.document_toxicity, (5, 0), "predicted", "toxic", 0.93),
        (queries.document_quality, (3, 1), "predicted", "quality", 0.97),
    ],
)
def test_accuracy_on_held_out_fold(
    spark, data_dir, corpus, query, fold, answer, truth, floor
):
    result = query(spark, data_dir).toPandas().set_index("doc_id").sort_index()
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % fold[0] == fold[1] for doc_id in corpus.index
    ]
    eval_mask = result.held_out & corpus[truth].notna()
    assert (
        result.score.between(0, 1).all()
        and (result[answer] == corpus[truth])[eval_mask].mean() >= floor
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    docs, labels = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("documents", "labels")
    )

    def corrupt_label(name, fold, wrong_label):
        return F.when(queries.in_fold(*fold), wrong_label).otherwise(F.col(name))

    docs.withColumn(
        "lang", corrupt_label("lang", queries.LANGUAGE_FOLD, "zz")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    folds = {"toxic": queries.TOXICITY_FOLD, "quality": queries.QUALITY_FOLD}
    flipped_labels = {
        name: corrupt_label(name, fold, 1 - F.col(name)) for name, fold in folds.items()
    }
    labels.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    for query in (
        queries.document_languages,
        queries.document_toxicity,
        queries.document_quality,
    ):
        expected, actual = (
            dict(collect_rows(query(spark, str(input_dir)).select("doc_id", "score")))
            for input_dir in (data_dir, tmp_path)
        )
        assert actual == pytest.approx(expected)


def test_base_license_phrases_match_brute_force_search(spark, data_dir, corpus):
    for row in queries.document_licenses(spark, data_dir).collect():
        words = re.findall(
            r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+",
            corpus.text[row.doc_id].encode().lower().decode(),
        )
        phrases = [
            (start, " ".join(words[start : start + n]))
            for n in (3, 4)
            for start in range(len(words) - n + 1)
        ]
        matches = {
            start: BASE_PHRASES[phrase]
            for start, phrase in phrases
            if phrase in BASE_PHRASES
        }
        match_span = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (
            len(words),
            len(matches),
            *match_span,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row.labels.split(","))


def test_token_digests_and_packed_chunks_match_reference_tokenizer(
    spark, data_dir, corpus, library
):
    encoded = [
        library.encode(text, add_special_tokens=False).ids for text in corpus.text
    ]
    for row in queries.document_tokens(spark, data_dir).collect():
        ids = encoded[row.doc_id]
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row[1:] == (
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    with_eos = [np.array([*ids, 1], "<u4") for ids in encoded]
    chunks = [
        (doc_id, start, ids[start : start + 4096])
        for doc_id, ids in enumerate(with_eos)
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.document_packing(spark, data_dir)
    expected = [
        (doc_id, start // 4096, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in chunks
    ]
    assert sorted(collect_rows(packed_df.drop("sequence_id", "offset"))) == expected
    assert assert_contiguous_packing(packed_df, 4096) == math.ceil(
        sum(map(len, with_eos)) / 4096
    )


def test_shard_manifest_and_repetition_metrics_match_reference(spark, data_dir, corpus):
    manifest = queries.document_shards(spark, data_dir)
    texts = corpus.text.str.encode("utf-8")
    assert_balanced_and_contiguous(manifest, 8)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in collect_rows(manifest)) == expected
    shards_per_text = (
        manifest.toPandas()
        .groupby("text_crc32")
        .shard.agg(["size", "nunique"])
        .query("size > 1")
    )
    assert (shards_per_text["nunique"] == 1).mean() >= 0.8
    for row in queries.document_repetition(spark, data_dir).collect():
        expected_metrics = reference_repetition_metrics(corpus.text[row.doc_id])
        assert {name: row[name] for name in expected_metrics} == pytest.approx(
            expected_metrics
        )


def test_duplicates_match_all_pairs_comparison(spark, data_dir, corpus):
    assert sorted(
        collect_rows(queries.document_duplicates(spark, data_dir))
    ) == brute_force_components(list(map(shingles, corpus.text)))
    vectors = np.stack(
        pd.read_parquet(table_path(data_dir, "embeddings"))
        .sort_values("vec_id")
        .embedding
    ).astype(float)
    assert sorted(
        collect_rows(queries.embedding_duplicates(spark, data_dir))
    ) == brute_force_duplicates(vectors)


def test_pipeline_filters_deduplicates_and_packs_documents(
    spark, data_dir, corpus, tmp_path
):
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    known_language, high_quality, deduplicated = (
        pd.read_parquet(tmp_path / name).sort_values("doc_id")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert list(deduplicated.columns) == ["doc_id", "text", "lang", "source", "n_chars"]
    assert len(known_language) >= 0.99 * len(corpus) and set(
        high_quality.doc_id
    ) <= set(known_language.doc_id)
    retention_rate = (
        corpus.assign(kept=corpus.index.isin(high_quality.doc_id))
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rate[0] <= 0.02 and retention_rate[1] >= 0.98
    is_canonical = [
        index == root
        for index, _, root in brute_force_components(
            list(map(shingles, high_quality.text))
        )
    ]
    assert (
        deduplicated.doc_id.tolist()
        == high_quality.doc_id[is_canonical].tolist()
        != high_quality.doc_id.tolist()
    )
    assert {row.doc_id for row in packed_df.collect()} == set(deduplicated.doc_id)
    assert_contiguous_packing(packed_df, 4096)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, corpus, name, stage):
    clean_text = corpus.text[
        (corpus.quality == 1) & corpus.n_chars.between(1_000, 3_000)
    ].iloc[0]
    texts = [
        clean_text,
        None,
        "",
        "12 + 34",
        "$$$ ".join(generate_text(Random(0), 100).split()),
        edge_case_texts()[-1],
    ]
    docs = documents(spark, texts).withColumns(
        {"lang": F.lit(None).cast("string"), "score": F.lit("x"), "length": F.lit(-1)}
    )
    docs = docs.union(docs.where("doc_id = 0")).union(
        docs.where("doc_id = 0").withColumn("doc_id", F.lit(None))
    )
    result = stage(spark, docs, data_dir)
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert (ids.count(0), ids.count(None)) == (
        1 if name == "ngram_jaccard_join" else 2,
        1,
    )
    rejected_ids = {"language_id": {1, 2, 3}, "quality_classifier": {4}}
    assert (
        rejected_ids[name].isdisjoint(ids)
        if name in rejected_ids
        else set(ids) == {None, *range(6)}
    )
    if name != "best_fit_packing":
        assert result.columns == docs.columns and result.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), data_dir).collect() == []
