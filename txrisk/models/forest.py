"""The production model: a class-weighted random forest with its depth tuned on a holdout set."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from threading import Semaphore

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.models.evaluation import pr_auc, with_fraud_score
from txrisk.models.fitting import (
    DRAW_COLUMN,
    RAW_VECTOR,
    SCALED_VECTOR,
    SEED,
    TREE_WEIGHT_COLUMN,
    TrainingSet,
    fit_scaler,
)
from txrisk.models.tree_tops import is_small_top, with_truncated_forest_score
from txrisk.schema import LABEL_COLUMN
from txrisk.session import run_concurrently

CLASSIFIER_COLUMNS = {
    "featuresCol": SCALED_VECTOR,
    "labelCol": LABEL_COLUMN,
    "weightCol": TREE_WEIGHT_COLUMN,
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest training settings. The defaults are the production values.

    `n_partitions` is the partition count of the `TrainingSet`. `parallel_fits` is the only setting that does not
    affect the model: it limits concurrent fits, each of which caches its own copy of the training data.
    """

    depths: tuple[int, ...] = (3, 7)
    num_trees: int = 35
    seed: int = SEED
    holdout_share: float = 0.2
    n_partitions: int | None = None
    parallel_fits: int = 1

    def classifier(self, depth: int) -> RandomForestClassifier:
        return RandomForestClassifier(
            **CLASSIFIER_COLUMNS,
            numTrees=self.num_trees,
            maxDepth=depth,
            seed=self.seed,
        )

    def is_held_out(self) -> Column:
        """Return a predicate for the `TrainingSet` rows held out for depth tuning."""
        return F.col(DRAW_COLUMN) < self.holdout_share


@dataclass(frozen=True)
class ForestSelection:
    """The best model, refitted on all training rows, and the holdout PR-AUC of each candidate depth."""

    model: PipelineModel
    holdout_pr_auc: dict[int, float]

    @property
    def forest(self) -> RandomForestClassificationModel:
        return self.model.stages[-1]

    @property
    def depth(self) -> int:
        return self.forest.getMaxDepth()


def select_forest(
    training_set: TrainingSet, settings: ForestSettings = ForestSettings()
) -> ForestSelection:
    """Select the depth with the best holdout PR-AUC and refit on all training rows. Ties go to the smaller depth."""
    depths = sorted(set(settings.depths))
    auc_by_depth = _compare_depths(training_set, settings, depths)
    return ForestSelection(
        training_set.fit(settings.classifier(max(depths, key=auc_by_depth.get))),
        auc_by_depth,
    )


def _compare_depths(
    training_set: TrainingSet, settings: ForestSettings, depths: Sequence[int]
) -> dict[int, float]:
    """Compute each depth's PR-AUC on a holdout from the training split, so no validation or test data is used.

    Shallow depths are evaluated by truncating the deepest forest; the others are fitted separately. Only fitting
    caches the training data and holds the semaphore, so one depth can be evaluated while the next is fitted.
    """
    if settings.parallel_fits < 1:
        raise ValueError("at least one depth must be fitted at a time")
    is_held_out = settings.is_held_out()
    scaled_df = fit_scaler(
        training_set.rows.filter(~is_held_out), RAW_VECTOR
    ).transform(training_set.rows)
    train_df = scaled_df.filter(~is_held_out)
    holdout_df = scaled_df.filter(is_held_out)
    fit_semaphore = Semaphore(settings.parallel_fits)
    spark = train_df.sparkSession
    max_depth = max(depths)
    truncated_depths = [
        depth
        for depth in depths
        if depth < max_depth and is_small_top(settings.num_trees, depth)
    ]

    def fit_and_evaluate(depth: int) -> dict[int, float | None]:
        with fit_semaphore:
            forest = settings.classifier(depth).fit(train_df)
        scores = {depth: with_fraud_score(forest, holdout_df)}
        if depth == max_depth:
            scores |= {
                d: with_truncated_forest_score(forest, d, holdout_df)
                for d in truncated_depths
            }
        return dict(
            zip(
                scores,
                run_concurrently(
                    spark, [partial(pr_auc, df) for df in scores.values()]
                ),
                strict=True,
            )
        )

    trials = [
        partial(fit_and_evaluate, depth)
        for depth in depths
        if depth not in truncated_depths
    ]
    auc_by_depth = ChainMap(
        *run_concurrently(spark, trials, settings.parallel_fits + 1)
    )
    return {depth: auc_by_depth[depth] or 0.0 for depth in depths}
