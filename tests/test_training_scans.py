"""Tests that training data preparation avoids redundant scans and conversions."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector

from tests.support import with_read_counter, synthetic_history, collect_rows
from txrisk.functions.features import feature_columns, is_labelled, is_valid
from txrisk.jobs import training
from txrisk.jobs.training import TrainingJob, input_digest, train
from txrisk.models.fitting import RAW_VECTOR, TrainingSet
from txrisk.models.forest import ForestSettings
from txrisk.operators.splitting import TimeSplit
from txrisk.operators.weights import ClassWeights
from txrisk.plans.training import open_store
from txrisk.schema import FEATURES, INPUTS


def test_class_counts_and_input_digest_share_one_scan(spark, tmp_path, monkeypatch):
    job = TrainingJob(
        f"{tmp_path}/rows", max_fpr=1.0, forest=ForestSettings(depths=(2,), num_trees=3)
    )
    df = synthetic_history(spark, 600, job.input_path)
    store = open_store(spark, str(tmp_path))
    split, (instrumented_df, read_counter) = TimeSplit.of(df), with_read_counter(df)
    monkeypatch.setattr(training, "read_input", lambda *_: (instrumented_df, split))
    train(spark, job, store)
    # The other two scans repartition the training rows and score the holdout rows.
    assert read_counter.value == 3 * 600

    entries = dict(collect_rows(store.entries().select("entry_name", "entry_value")))
    train_df = df.filter(split.is_train())
    n_usable = train_df.filter(is_labelled() & is_valid()).count()
    assert (int(entries["n_train"]), int(entries["n_train_skipped"])) == (
        n_usable,
        train_df.count() - n_usable,
    )
    assert float(entries["weight_for_fraud"]) == ClassWeights.of(train_df).fraud
    assert entries["input_digest"] == input_digest(df)


def test_training_vectors_are_dense_and_match_vector_assembler(spark):
    # Synthetic rows whose values are mostly negative zero.
    input_exprs = [
        f"{'id + 0.5D' if name == 'tx_amount' else '-(0.0D * id)'} AS {name}"
        for name in INPUTS
    ]
    df = spark.range(10).selectExpr("int(id % 2) AS tx_fraud", *input_exprs)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol=RAW_VECTOR)
    prepared_rows = TrainingSet.of(df).rows.collect()
    assembled_df = assembler.transform(df.select(feature_columns()))

    def serialize_vectors(vector_rows):
        return sorted(row[RAW_VECTOR].toArray().tobytes() for row in vector_rows)

    assert serialize_vectors(prepared_rows) == serialize_vectors(assembled_df.collect())
    assert {type(row[RAW_VECTOR]) for row in prepared_rows} == {DenseVector}
