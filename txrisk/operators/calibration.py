"""Calibration metrics and isotonic regression from class-weighted scores to observed fraud rates."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import is_fraud
from txrisk.operators.curves import score_counts
from txrisk.operators.joins import Lookup
from txrisk.operators.running import RANGE_ID, RangePartitions, cumulative_max

SCORE_BANDS = 10

# At each level of the tree reduction, one task pools the blocks of 2^5 adjacent ranges.
_FAN_IN_BITS = 5


def calibration_bands(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean score, observed fraud rate and Brier score in ten equal-width score bands per model."""
    score = F.col("fraud_score")
    band = F.least((score * SCORE_BANDS).cast("int"), F.lit(SCORE_BANDS - 1))
    return scores.groupBy(*keys, band.alias("score_band")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_fraud()).alias("n_fraud"),
        F.avg(score).alias("mean_score"),
        F.avg("tx_fraud").alias("fraud_rate"),
        F.avg(F.pow(score - F.col("tx_fraud"), 2)).alias("brier"),
    )


def fit_isotonic_calibration(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a non-decreasing, least-squares fraud probability for each model and distinct score.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. Each batch of
    consecutive scores is therefore pooled independently, and the few remaining blocks are merged in a tree
    reduction over the ranges. The result is exact, and no task needs to hold all of a model's scores.
    """
    counts = score_counts(scores, keys).selectExpr(
        *keys, "fraud_score", "n_fraud + n_legit AS n_rows", "n_fraud"
    )
    ranges = RangePartitions(counts, keys, ["fraud_score"])
    pool_violators = _make_adjacent_violator_pooler(keys)
    schema = ranges.rows.schema
    sorted_df = ranges.rows.sortWithinPartitions(*keys, "fraud_score")
    blocks = sorted_df.mapInPandas(lambda batches: map(pool_violators, batches), schema)
    for _ in range(max(math.ceil(math.log2(ranges.count) / _FAN_IN_BITS), 1)):
        by_parent_range = blocks.withColumn(
            RANGE_ID, F.shiftright(RANGE_ID, _FAN_IN_BITS)
        ).groupBy(*keys, RANGE_ID)
        blocks = by_parent_range.applyInPandas(
            lambda group: pool_violators(group.sort_values("fraud_score")), schema
        )
    block_rates = blocks.selectExpr(
        *keys, "fraud_score", "n_fraud / n_rows AS block_rate"
    )
    joined_df = Lookup(block_rates, [*keys, "fraud_score"]).join(ranges.rows, "left")
    return ranges.accumulate(joined_df, calibrated=cumulative_max("block_rate")).drop(
        "block_rate"
    )


def _make_adjacent_violator_pooler(
    keys: Sequence[str],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a function that merges a model's sorted blocks until fraud rates increase. Each keeps its lowest score."""

    def pool_violators(blocks: pd.DataFrame) -> pd.DataFrame:
        starts = np.arange(len(blocks))
        is_group_start = ~blocks.duplicated([*keys, RANGE_ID]).to_numpy()
        n_rows = blocks.n_rows.to_numpy()
        n_fraud = blocks.n_fraud.to_numpy()
        while True:
            boundaries = np.flatnonzero(
                is_group_start[starts] | (np.diff(n_fraud / n_rows, prepend=0) > 0)
            )
            if len(boundaries) == len(starts):
                return blocks.iloc[starts].assign(n_rows=n_rows, n_fraud=n_fraud)
            starts = starts[boundaries]
            n_rows = np.add.reduceat(n_rows, boundaries)
            n_fraud = np.add.reduceat(n_fraud, boundaries)

    return pool_violators
