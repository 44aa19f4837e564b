"""Decision threshold selection, by maximum false-positive rate (FPR) or by misclassification cost.

Input rows have a `fraud_score` and a label of 0 or 1; `keys` lists the columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.clock import time_features
from txrisk.functions.numbers import double_array_literal, finite, round_money
from txrisk.operators.curves import operating_points
from txrisk.operators.splitting import TEST, VALIDATION, VALIDATION_DAYS

MAX_FPR = 0.05

# The 17 candidate thresholds from 0.1 to 0.9. The step is 0.05 with the rounding error of
# (0.1 + 0.05) - 0.1, because stored policies hold exactly these doubles.
THRESHOLD_GRID = tuple(0.1 + step * 0.05000000000000002 for step in range(17))

CHOSEN = "chosen"
ONE_CLASS = "one_class"
OVER_CAP = "over_cap"

# Column prefix and SQL filter for each held-out split.
_HELD_OUT_FILTERS = {
    "val_": f"split_name = '{VALIDATION}'",
    "test_": f"split_name = '{TEST}'",
}

# Additive SQL aggregates, keyed by their (flagged, unflagged) output column names.
Totals = Mapping[tuple[str, str], str]


def sweep(
    scores_df: DataFrame, keys: Sequence[str], grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """Compute confusion counts, recall and FPR at every grid threshold in one scan."""
    return _split_totals_by_threshold(
        scores_df, keys, grid, _confusion_totals("", "true")
    ).withColumns(_rate_columns(""))


def select_and_evaluate_thresholds(
    held_out_df: DataFrame,
    keys: Sequence[str],
    max_fpr: float = MAX_FPR,
    needs_fraud: bool = True,
) -> DataFrame:
    """Select each model's threshold on the validation split and evaluate it on the test split.

    `split_name` identifies the split. The lowest grid value within `max_fpr` has the best recall.
    `outcome` reports whether one exists; if not, the threshold and its metrics are null.
    FPR depends only on legit rows, so selection requires no fraud rows if `needs_fraud` is False.
    """
    is_eligible = (
        F.col("has_both_classes") if needs_fraud else F.col("val_fpr").isNotNull()
    )
    candidate = F.expr(
        "struct(threshold, val_recall, val_fpr, test_tp AS tp, test_fp AS fp, test_fn AS fn, test_tn AS tn,"
        " test_recall, test_fpr)"
    )
    models_df = (
        _sweep_held_out(held_out_df, keys, {})
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_eligible & (F.col("val_fpr") <= max_fpr), candidate)).alias(
                "best"
            ),
            F.bool_or(is_eligible).alias("can_choose"),
            F.expr(
                "zeroifnull(max(val_tp + val_fp + val_fn + val_tn)) AS n_validation"
            ),
            F.expr("zeroifnull(max(test_tp + test_fp + test_fn + test_tn)) AS n_test"),
            F.expr("zeroifnull(max(test_tp + test_fn)) AS n_test_fraud"),
            F.min("val_fpr").alias("lowest_val_fpr"),
        )
    )
    outcome = (
        F.when(F.col("best").isNotNull(), CHOSEN)
        .when(F.col("can_choose"), OVER_CAP)
        .otherwise(ONE_CLASS)
    )
    count_cols = ("n_validation", "n_test", "n_test_fraud")
    return models_df.select(
        *keys, outcome.alias("outcome"), *count_cols, "lowest_val_fpr", "best.*"
    )


def select_min_cost_thresholds(
    held_out_df: DataFrame,
    keys: Sequence[str],
    review_cost: float,
    max_fpr: float = MAX_FPR,
) -> DataFrame:
    """Select each model's threshold by lowest validation cost and compare its test cost with the FPR-capped threshold's.

    A false negative costs its `tx_amount`, if positive, and every alert costs `review_cost`. Models
    missing a class in the validation split are excluded.
    """
    loss = F.when(
        F.col("tx_fraud") == 1, F.greatest(finite(F.col("tx_amount")), F.lit(0.0))
    ).otherwise(0.0)
    loss_totals = {
        (f"{prefix}saved", f"{prefix}lost"): f"sum(if({condition}, loss, 0))"
        for prefix, condition in _HELD_OUT_FILTERS.items()
    }
    cost_cols = {
        f"{prefix}cost": round_money(
            F.col(f"{prefix}lost") + F.expr(f"{prefix}tp + {prefix}fp") * review_cost
        )
        for prefix in _HELD_OUT_FILTERS
    }
    capped_candidate = F.expr(
        "struct(threshold AS capped_threshold, test_cost AS capped_test_cost)"
    )
    sweep_df = _sweep_held_out(
        held_out_df.withColumn("loss", loss), keys, loss_totals
    ).filter("has_both_classes")
    models_df = (
        sweep_df.withColumns(cost_cols)
        .groupBy(*keys)
        .agg(
            F.expr(
                "min_by(struct(threshold, val_cost, val_fpr, test_cost), struct(val_cost, step)) AS cheapest"
            ),
            F.min(F.when(F.col("val_fpr") <= max_fpr, capped_candidate)).alias(
                "capped"
            ),
        )
    )
    return models_df.select(*keys, "cheapest.*", "capped.*")


def backtest_rolling_thresholds(
    scores_df: DataFrame,
    keys: Sequence[str],
    window_days: int = VALIDATION_DAYS,
    max_fpr: float = MAX_FPR,
) -> DataFrame:
    """For each model and date, select a threshold on the preceding `window_days` days and evaluate it on that date.

    The threshold and its rates are null if the window has no legit rows or no candidate satisfies `max_fpr`.
    """
    daily_keys = [*keys, "tx_date"]
    sweep_df = sweep(
        scores_df.dropna(subset="tx_datetime").withColumn(
            "tx_date", time_features("tx_datetime")
        ),
        daily_keys,
    )
    trailing_window = (
        Window.partitionBy(*keys, "step")
        .orderBy(F.unix_date("tx_date"))
        .rangeBetween(-window_days, -1)
    )
    trailing_fpr = F.try_divide(
        F.sum("fp").over(trailing_window),
        F.sum(F.expr("fp + tn")).over(trailing_window),
    )
    candidate = F.when(
        F.col("earlier_fpr") <= max_fpr,
        F.struct("threshold", "earlier_fpr", "recall", "fpr"),
    )
    return (
        sweep_df.withColumn("earlier_fpr", trailing_fpr)
        .groupBy(*daily_keys)
        .agg(F.expr("max(tp + fp + fn + tn) AS n_rows"), F.min(candidate).alias("best"))
        .select(*daily_keys, "n_rows", "best.*")
    )


def select_exact_thresholds(
    scores_df: DataFrame, keys: Sequence[str], caps_per_mille: Sequence[int]
) -> DataFrame:
    """For each per-mille FPR cap, select the lowest observed score that satisfies it as the threshold."""

    def build_selection_sql(cap: int) -> str:
        filter_clause = (
            f"FILTER (WHERE total_legit > 0 AND 1000 * fp <= {cap:d} * total_legit)"
        )
        return (
            f"struct({cap:d} AS cap_per_mille, min(fraud_score) {filter_clause} AS threshold,"
            f" max(recall) {filter_clause} AS val_recall, max(fpr) {filter_clause} AS val_fpr)"
        )

    selections = F.expr(
        f"array({', '.join(map(build_selection_sql, caps_per_mille))}) AS choices"
    )
    return (
        operating_points(scores_df, keys)
        .groupBy(*keys)
        .agg(selections)
        .select(*keys, F.inline("choices"))
    )


def _sweep_held_out(
    held_out_df: DataFrame, keys: Sequence[str], extra_totals: Totals
) -> DataFrame:
    """Compute the `sweep` metrics for both held-out splits, as `val_` and `test_` columns."""
    totals, rates = dict(extra_totals), {}
    for prefix, condition in _HELD_OUT_FILTERS.items():
        totals |= _confusion_totals(prefix, condition)
        rates |= _rate_columns(prefix)
    has_both_classes = F.expr("val_tp + val_fn > 0 AND val_fp + val_tn > 0")
    sweep_df = _split_totals_by_threshold(held_out_df, keys, THRESHOLD_GRID, totals)
    return sweep_df.withColumns({**rates, "has_both_classes": has_both_classes})


def _confusion_totals(prefix: str, condition: str) -> Totals:
    return {
        (f"{prefix}tp", f"{prefix}fn"): f"count_if({condition} AND tx_fraud = 1)",
        (f"{prefix}fp", f"{prefix}tn"): f"count_if({condition} AND tx_fraud = 0)",
    }


def _rate_columns(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}recall": F.expr(f"try_divide({prefix}tp, {prefix}tp + {prefix}fn)"),
        f"{prefix}fpr": F.expr(f"try_divide({prefix}fp, {prefix}fp + {prefix}tn)"),
    }


def _split_totals_by_threshold(
    scores_df: DataFrame, keys: Sequence[str], grid: Sequence[float], totals: Totals
) -> DataFrame:
    """Compute each total separately for flagged and unflagged rows, per model and threshold.

    Rows are binned by how many thresholds their score meets, leaving at most `len(grid) + 1` rows per model.
    This small histogram is repartitioned once, so no later step needs a shuffle.
    """
    thresholds = sorted(map(float, grid))
    bin_index = F.expr(
        " + ".join(f"int(fraud_score >= {threshold!r}D)" for threshold in thresholds)
    )
    histogram_df = scores_df.groupBy(*keys, bin_index.alias("reached")).agg(
        *[F.expr(f"{agg_sql} AS _{name}") for (name, _), agg_sql in totals.items()]
    )
    partitioned_df = (
        histogram_df.repartition(*keys) if keys else histogram_df.repartition(1)
    )
    exploded_df = partitioned_df.select(
        "*", F.posexplode(double_array_literal(thresholds)).alias("step", "threshold")
    )
    return exploded_df.groupBy(*keys, "step", "threshold").agg(
        *[
            F.expr(f"sum(if(reached > step, _{flagged}, 0)) AS {flagged}")
            for flagged, _ in totals
        ],
        *[
            F.expr(f"sum(if(reached > step, 0, _{flagged})) AS {unflagged}")
            for flagged, unflagged in totals
        ],
    )
