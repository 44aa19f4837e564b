"""Pairwise comparison of served models on the transactions scored by both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.features import is_fraud, is_labelled, is_legit
from txrisk.functions.numbers import sum_if
from txrisk.operators.joins import Lookup, join_many_to_many
from txrisk.sources.scratch import materialize

# Maximum number of run decisions per transaction collected into one row or assigned to one join shard.
RUNS_PER_PATTERN = 200

_TRANSACTION_KEYS = ("tx_id", "tx_fraud")


def compare_runs(
    served_scores: DataFrame, runs_per_pattern: int = RUNS_PER_PATTERN
) -> DataFrame:
    """For each pair of runs, count the shared transactions flagged by both or by only one, split by label."""
    classes = {"fraud": is_fraud(), "legit": is_legit()}
    flagged_a = F.col("a.flagged")
    flagged_b = F.col("b.flagged")
    outcomes = {
        "both": flagged_a & flagged_b,
        "only_a": flagged_a & ~flagged_b,
        "only_b": ~flagged_a & flagged_b,
    }
    decision_pairs = _pair_decisions(
        served_scores.filter(is_labelled()), runs_per_pattern
    )
    return decision_pairs.groupBy(
        F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")
    ).agg(
        *[
            sum_if(in_class, "n").alias(f"n_{label}")
            for label, in_class in classes.items()
        ],
        *[
            sum_if(in_class & outcome, "n").alias(f"{label}_{name}")
            for label, in_class in classes.items()
            for name, outcome in outcomes.items()
        ],
    )


def _pair_decisions(labelled_df: DataFrame, runs_per_pattern: int) -> DataFrame:
    """Pair the runs' latest decisions as `a` and `b`, with the label and transaction count `n`.

    Most transactions are scored by a few runs, but a health probe may be scored by every run ever served.
    These hot keys are handled separately. Hot key detection is skipped when the log contains few runs.
    """
    decisions = (
        labelled_df.groupBy("tx_id", "run_id")
        .agg(
            F.max_by("tx_fraud", "score_id").alias("tx_fraud"),
            F.max_by("flagged", "score_id").alias("flagged"),
        )
        .select(*_TRANSACTION_KEYS, F.struct("run_id", "flagged").alias("decision"))
    )
    if labelled_df.select("run_id").distinct().count() <= runs_per_pattern:
        return _pair_by_pattern(decisions)
    decisions = materialize(decisions)
    counts = decisions.groupBy(*_TRANSACTION_KEYS).count()
    hot_keys = Lookup(
        counts.filter(F.col("count") > runs_per_pattern), _TRANSACTION_KEYS
    )
    regular_pairs = _pair_by_pattern(hot_keys.join(decisions, "left_anti"))
    return regular_pairs.unionByName(
        _pair_by_shard(hot_keys.join(decisions, "left_semi"), runs_per_pattern)
    )


def _pair_by_pattern(decisions: DataFrame) -> DataFrame:
    """Count transactions per decision pattern, then explode only the few distinct patterns into pairs."""
    patterns = (
        decisions.groupBy(*_TRANSACTION_KEYS)
        .agg(F.sort_array(F.collect_list("decision")).alias("pattern"))
        .filter(F.size("pattern") > 1)
        .groupBy("pattern", "tx_fraud")
        .agg(F.count("*").alias("n"))
    )
    decision_b = F.explode(
        F.slice("pattern", F.col("place") + 2, F.size("pattern"))
    ).alias("b")
    return patterns.select("*", F.posexplode("pattern").alias("place", "a")).select(
        "tx_fraud", "a", decision_b, "n"
    )


def _pair_by_shard(decisions: DataFrame, runs_per_shard: int) -> DataFrame:
    """Pair each transaction's decisions across tasks with a sharded self-join, returning one row per pair."""
    left, right = (decisions.withColumnRenamed("decision", side) for side in ("a", "b"))
    joined_df = join_many_to_many(left, right, _TRANSACTION_KEYS, runs_per_shard)
    return joined_df.filter("a.run_id < b.run_id").selectExpr(
        "tx_fraud", "a", "b", "1L AS n"
    )
