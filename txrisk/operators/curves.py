"""Precision-recall curves and PR AUC for multiple models at once.

Input rows have a `fraud_score` and a 0/1 label; `keys` lists the columns that identify a model.
Each distinct score, in descending order, is a point on the curve. AUC uses the trapezoidal rule,
starting from recall 0 at the first point's precision, and is 0 if there are no fraud rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.features import is_fraud, is_legit
from txrisk.operators.joins import Lookup
from txrisk.operators.running import group_sum, cumulative_sum, with_running_aggregates

# A binned curve has a point at and just above each of 2^9 - 1 cut points, about 1,000 in total.
_SEARCH_STEPS = 9
_N_CUT_POINTS = 2**_SEARCH_STEPS - 1
_SKETCH_ACCURACY = 10_000

BOOTSTRAP_DRAWS = 2000
_DRAWS_PER_BATCH = 250


def score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count fraud and legit rows per distinct score. Partial aggregation combines ties before the shuffle."""
    return scores.groupBy(*keys, "fraud_score").agg(
        F.count_if(is_fraud()).alias("n_fraud"), F.count_if(is_legit()).alias("n_legit")
    )


def operating_points(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision, recall and false positive rate using each distinct score as an inclusive threshold."""
    points = with_running_aggregates(
        score_counts(scores, keys),
        keys,
        [F.desc("fraud_score")],
        tp=cumulative_sum("n_fraud"),
        fp=cumulative_sum("n_legit"),
        total_fraud=group_sum("n_fraud"),
        total_legit=group_sum("n_legit"),
    )
    rates = {
        "recall": F.try_divide("tp", "total_fraud"),
        "fpr": F.try_divide("fp", "total_legit"),
    }
    return points.withColumns({"alert_precision": F.expr("tp / (tp + fp)"), **rates})


def exact_pr_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact PR AUC, row count and fraud count per model."""
    counts = score_counts(scores, keys)
    points = with_running_aggregates(
        counts,
        keys,
        [F.desc("fraud_score")],
        tp=cumulative_sum("n_fraud"),
        fp=cumulative_sum("n_legit"),
    )
    return _trapezoidal_auc(points, keys)


def binned_score_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `score_counts` over about 1,000 score bins, with the bin index in `fraud_score`.

    Only fraud rows change recall, so the cut points are approximate quantiles of each model's fraud
    scores, and each cut point gets its own bin. Each bin between cut points then spans about 0.2% of
    recall, regardless of the score distribution. Two scans replace the sort required by the exact curve.
    """
    quantiles = ", ".join(
        f"{step / (_N_CUT_POINTS - 1)!r}D" for step in range(_N_CUT_POINTS)
    )
    sketch = F.expr(
        f"percentile_approx(fraud_score, array({quantiles}), {_SKETCH_ACCURACY})"
    )
    cut_points = Lookup(
        scores.where(is_fraud()).groupBy(*keys).agg(sketch.alias("cuts")), keys
    )
    binned_df = cut_points.join(
        scores.select(*keys, "fraud_score", "tx_fraud"), "left"
    ).withColumn("below", F.lit(0))
    for step in reversed(range(_SEARCH_STEPS)):
        stride = F.expr(
            f"if(get(cuts, below + {2**step - 1}) < fraud_score, {2**step}, 0)"
        )
        binned_df = binned_df.withColumn("below", F.col("below") + stride)
    bin_index = F.expr("2 * below + int(get(cuts, below) <=> fraud_score)")
    return score_counts(binned_df.withColumn("fraud_score", bin_index), keys)


def binned_pr_auc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate each model's PR AUC from a binned curve of about 1,000 points."""
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc("fraud_score"))
    cumulative_counts = {
        "tp": F.sum("n_fraud").over(cumulative_window),
        "fp": F.sum("n_legit").over(cumulative_window),
    }
    return _trapezoidal_auc(
        binned_score_counts(scores, keys).withColumns(cumulative_counts), keys
    )


def pr_auc_interval(
    scores: DataFrame,
    keys: Sequence[str],
    confidence: float = 0.95,
    n_resamples: int = BOOTSTRAP_DRAWS,
    seed: int = 42,
) -> DataFrame:
    """Compute the exact PR AUC with a bootstrap confidence interval.

    Resampling rows with replacement is a multinomial draw over the binned counts, so the cost per resample
    is independent of the row count. Each resample's deviation from the binned AUC is applied to the exact
    AUC, which cancels the small bias introduced by binning.
    """
    bin_counts = F.sort_array(
        F.collect_list(F.struct("fraud_score", "n_fraud", "n_legit")), asc=False
    )
    curves = (
        binned_score_counts(scores, keys).groupBy(*keys).agg(bin_counts.alias("cells"))
    )
    batch_id = F.explode(
        F.sequence(F.lit(1), F.lit(-(-n_resamples // _DRAWS_PER_BATCH)))
    )
    batches = curves.withColumn("batch", batch_id).repartition(
        scores.sparkSession.sparkContext.defaultParallelism
    )
    batch_seed = F.xxhash64(*keys, "batch", F.lit(seed))
    auc_deltas = _bootstrap_auc_deltas(
        F.col("cells.n_fraud"), F.col("cells.n_legit"), batch_seed
    )
    tail_prob = (1 - confidence) / 2
    margins = (
        batches.select(*keys, F.explode(auc_deltas).alias("deviation"))
        .groupBy(*keys)
        .agg(F.percentile("deviation", [tail_prob, 1 - tail_prob]).alias("margins"))
    )
    bounds = {
        name: F.least(
            F.greatest(F.col("pr_auc") + F.col("margins")[index], F.lit(0.0)),
            F.lit(1.0),
        )
        for index, name in enumerate(("auc_low", "auc_high"))
    }
    return (
        exact_pr_auc(scores, keys)
        .join(margins, list(keys))
        .withColumns(bounds)
        .drop("margins")
    )


def _trapezoidal_auc(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply the trapezoidal rule, deriving the previous precision from each point's own counts to avoid a lag.

    Summing as decimals makes the result independent of partitioning, so identical curves get identical AUCs.
    """
    precision = F.expr("tp / (tp + fp)")
    prev_precision = F.coalesce(
        F.expr("try_divide(tp - n_fraud, tp - n_fraud + fp - n_legit)"), precision
    )
    trapezoid = F.when(
        F.col("n_fraud") > 0,
        (F.col("n_fraud") * (precision + prev_precision) / 2).cast("decimal(34,18)"),
    )
    return points.groupBy(*keys).agg(
        F.expr("sum(n_fraud + n_legit) AS n_rows"),
        F.sum("n_fraud").alias("n_fraud"),
        F.coalesce(
            F.try_divide(F.sum(trapezoid).cast("double"), F.sum("n_fraud")), F.lit(0.0)
        ).alias("pr_auc"),
    )


def _bootstrap_auc_deltas(n_fraud: Column, n_legit: Column, seed: Column) -> Column:
    """Return the AUC deltas for one batch of bootstrap resamples, given counts in descending score order."""

    def compute_auc(counts: np.ndarray) -> np.ndarray:
        fraud, legit = np.split(counts, 2, axis=-1)
        tp = fraud.cumsum(axis=-1)
        flagged = (fraud + legit).cumsum(axis=-1)
        precision = tp / np.maximum(flagged, 1)
        prev_flagged = flagged - fraud - legit
        prev_precision = np.where(
            prev_flagged > 0, (tp - fraud) / np.maximum(prev_flagged, 1), precision
        )
        return (fraud * (precision + prev_precision) / 2).sum(axis=-1) / np.maximum(
            tp[..., -1], 1
        )

    def bootstrap_curve(
        fraud: np.ndarray, legit: np.ndarray, batch_seed: int
    ) -> np.ndarray:
        counts = np.concatenate([fraud, legit])
        rng = np.random.default_rng(abs(int(batch_seed)))
        return compute_auc(
            rng.multinomial(counts.sum(), counts / counts.sum(), _DRAWS_PER_BATCH)
        ) - compute_auc(counts)

    def bootstrap_curves(
        fraud_counts: pd.Series, legit_counts: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                bootstrap_curve(*curve)
                for curve in zip(fraud_counts, legit_counts, seeds, strict=True)
            ]
        )

    return F.pandas_udf(bootstrap_curves, "array<double>")(n_fraud, n_legit, seed)
