"""Test reports against small, hand-computed examples to catch bugs shared by a plan and its reference SQL."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.odd_tables import write_table
from tests.support import assert_same_rows
from txrisk.operators.thresholds import THRESHOLD_GRID
from txrisk.plans import (
    data_quality,
    evaluation,
    feeds,
    monitoring,
    preparation,
    tracking,
)

MICROSECOND = timedelta(microseconds=1)
SERVING_RUN = {"run_id": "r", "policy_json": '{"threshold": 0.5}'}


def june_timestamp(day, hour=0, minute=0):
    return datetime(2024, 6, 1, hour, minute) + timedelta(days=day - 1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def answers(columns, *rows):
    """Build score log records for the serving run, expanding each `score` into a `probability` array."""
    indexed_rows = enumerate(table(columns, *rows))
    return [
        {
            "run_id": "r",
            "score_id": i,
            "tx_id": i,
            "probability": [0.0, row["score"]],
            **row,
        }
        for i, row in indexed_rows
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(plan, **tables):
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return plan(spark, str(tmp_path))

    return run_plan


def test_label_counts_as_wrong_only_while_current_verdict_differs_from_final(run):
    reports = table(
        "report_id tx_id reported_at is_fraud",
        *[(1, 1, june_timestamp(2), 1), (2, 1, june_timestamp(21), 1)],
        *[(3, 2, june_timestamp(9) + MICROSECOND, 1)],
        *[(4, 3, june_timestamp(10), 1)],
        *[
            (5, 4, june_timestamp(5), 1),
            (6, 4, june_timestamp(30), 0),
            (7, 4, june_timestamp(31), None),
        ],
        *[
            (8, 5, june_timestamp(6), 0),
            (9, 5, june_timestamp(15), 1),
            (10, 5, june_timestamp(25), 0),
        ],
    )
    rows = table(
        "tx_id tx_datetime tx_fraud",
        *[(day, june_timestamp(day), 0) for day in (1, 2, 2, 3, 4)],
        (5, june_timestamp(5), 1),
    )
    assert_same_rows(
        run(feeds.daily_label_maturity, tx_features=rows, fraud_reports=reports),
        [
            (
                date(2024, 6, 1),
                1,
                0,
                1,
                1,
                0,
                0,
            ),  # corrected after a day, confirmed after twenty
            (
                date(2024, 6, 2),
                2,
                0,
                2,
                2,
                2,
                0,
            ),  # corrected just after the seventh day
            (date(2024, 6, 3), 1, 0, 1, 1, 0, 0),  # corrected exactly seven days later
            (
                date(2024, 6, 4),
                1,
                0,
                0,
                0,
                0,
                0,
            ),  # reported, but the final verdict matches the original label
            (
                date(2024, 6, 5),
                1,
                1,
                0,
                1,
                0,
                1,
            ),  # correct on the seventh day, wrong again on the fourteenth
        ],
    )


def test_late_arrival_impact_includes_cross_midnight_windows_and_older_predecessors(
    run,
):
    rows = table(
        "tx_id customer_id tx_datetime received_at",
        *[
            (1, 1, june_timestamp(1, 23, 59), june_timestamp(2, 0, 11)),
            (2, 1, june_timestamp(2, 0, 1), june_timestamp(2, 0, 1)),
        ],
        *[
            (3, 2, june_timestamp(3), june_timestamp(6, 0, 1)),
            (4, 2, june_timestamp(6), june_timestamp(6)),
        ],
        *[
            (5, 3, june_timestamp(7), june_timestamp(20)),
            (6, 3, june_timestamp(7, 12), june_timestamp(7, 12)),
            (7, 3, june_timestamp(8), june_timestamp(8)),
        ],
        *[
            (8, 4, june_timestamp(9), june_timestamp(9)),
            (9, 4, june_timestamp(9), june_timestamp(9, 0, 2)),
        ],
    )
    feed = [
        row | {"tx_amount": 1.0, "tx_fraud": int(row["tx_id"] == 2)} for row in rows
    ]
    assert_same_rows(
        run(feeds.late_arrival_impact, card_transactions=feed + feed[:2]),
        [
            (date(2024, 6, 1), 1, 0, 0, 0, 0.0),
            (date(2024, 6, 2), 1, 1, 1, 1, 600.0),
            (date(2024, 6, 3), 1, 0, 0, 0, 0.0),
            (date(2024, 6, 6), 1, 1, 0, 0, 60.0),
            (date(2024, 6, 7), 2, 1, 0, 0, 12.5 * 86400),
            (
                date(2024, 6, 8),
                1,
                0,
                0,
                0,
                0.0,
            ),  # the late row is exactly 24 hours older and not the direct predecessor
            (date(2024, 6, 9), 2, 1, 0, 0, 120.0),
        ],
    )


def test_terminal_risk_uses_only_prior_verdicts_in_30_day_window(run):
    tx_times = {
        1: june_timestamp(1),
        2: june_timestamp(1),
        3: june_timestamp(5),
        4: june_timestamp(6),
        5: june_timestamp(11),
        6: june_timestamp(31),
        7: june_timestamp(31) + MICROSECOND,
    }
    rows = table(
        "tx_id terminal_id tx_datetime",
        *[(tx_id, 9, ts) for tx_id, ts in tx_times.items()],
        (8, None, june_timestamp(2)),
    )
    reports = table(
        "report_id tx_id reported_at is_fraud",
        *[
            (1, 1, june_timestamp(5), 1),
            (1, 1, june_timestamp(5), 1),
            (2, 1, june_timestamp(7), None),
        ],
        *[
            (3, 2, june_timestamp(2), 1),
            (4, 2, june_timestamp(10), 1),
            (5, 2, june_timestamp(10), 0),
        ],
        (6, 5, june_timestamp(3), 1),
    )
    result_df = run(
        feeds.terminal_risk_features,
        tx_features=rows[:5],
        card_transactions=rows[3:],
        fraud_reports=reports,
    )
    assert_same_rows(
        result_df.drop("terminal_id", "tx_datetime"),
        [
            (1, 0, 0, 0.0),
            (2, 0, 0, 0.0),
            (3, 2, 1, 0.5),
            (4, 3, 2, 2 / 3),
            (5, 4, 1, 0.25),
            (6, 5, 2, 0.4),
            (7, 4, 1, 0.25),
        ],
    )


def test_coverage_is_null_outside_log_date_range_and_zero_during_outage(run):
    feature_rows = table(
        "tx_id tx_datetime tx_amount",
        *[(i, june_timestamp(day), 5.0) for i, day in enumerate((1, 2, 2, 2, 3, 4, 5))],
    )
    score_log = answers(
        "tx_id tx_datetime scored_at tx_amount score",
        (1, june_timestamp(2), june_timestamp(2, 0, 1), 5.0, 0.1),
        (2, june_timestamp(2), june_timestamp(2, 0, 2), 6.0, 0.1),
        (3, june_timestamp(2), june_timestamp(2), 5.0, math.nan),
        (5, june_timestamp(4), june_timestamp(4), 5.0, 0.1),
        (99, june_timestamp(4), june_timestamp(4), 5.0, 0.1),
    )
    assert_same_rows(
        run(
            monitoring.daily_serving_coverage,
            tx_features=feature_rows,
            score_log=score_log,
        ),
        [
            (date(2024, 6, 1), 1, 0, 0, 0, 0, 0, None),
            (date(2024, 6, 2), 3, 2, 1, 1, 1, 0, 2 / 3),
            (date(2024, 6, 3), 1, 0, 0, 0, 0, 0, 0.0),
            (date(2024, 6, 4), 1, 1, 0, 0, 0, 1, 1.0),
            (date(2024, 6, 5), 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_cheapest_threshold_accepts_false_positive_to_detect_high_value_fraud(run):
    score_log = answers(
        "tx_datetime tx_fraud tx_amount score",
        *[
            (june_timestamp(1), 1, 100.0, 0.32),
            (june_timestamp(1), 0, 1.0, 0.62),
            (june_timestamp(1), 0, 1.0, 0.17),
        ],
        (june_timestamp(1) - MICROSECOND, 1, 999.0, 0.12),
        *[(june_timestamp(8), 1, 40.0, 0.5), (june_timestamp(15), 0, 1.0, 0.95)],
    )
    expected = [("r", THRESHOLD_GRID[2], 10.0, 0.5, 10.0, THRESHOLD_GRID[11], 45.0)]
    assert_same_rows(run(evaluation.cheapest_threshold, score_log=score_log), expected)


def test_rolling_threshold_uses_previous_seven_days(run):
    score_log = answers(
        "tx_datetime tx_fraud score",
        (june_timestamp(1), 0, 0.52),
        (june_timestamp(8), 0, 0.22),
        (june_timestamp(8), 1, 0.6),
        (june_timestamp(9), 0, 0.3),
    )
    assert_same_rows(
        run(evaluation.rolling_threshold_backtest, score_log=score_log),
        [
            ("r", date(2024, 6, 1), 1, None, None, None, None),
            ("r", date(2024, 6, 8), 2, THRESHOLD_GRID[9], 0.0, 1.0, 0.0),
            ("r", date(2024, 6, 9), 1, THRESHOLD_GRID[3], 0.0, None, 1.0),
        ],
    )


def test_held_out_overlap_counts_ids_present_in_training_split(run):
    rows = table(
        "tx_id customer_id terminal_id tx_datetime tx_fraud",
        (1, 10, 20, june_timestamp(1) - MICROSECOND, 1),
        *[(1, 10, 21, june_timestamp(1), 1), (2, 10, None, june_timestamp(2), 0)],
        *[(3, 11, 20, june_timestamp(8), 1), (4, 11, 21, june_timestamp(15), 0)],
    )
    assert_same_rows(
        run(preparation.held_out_overlap, tx_features=rows),
        [
            ("validation", "tx_id", 2, 1, 2, 1, 1, 1),
            ("validation", "customer_id", 1, 1, 2, 2, 1, 1),
            ("validation", "terminal_id", 1, 0, 1, 0, 1, 0),
            ("test", "tx_id", 2, 0, 2, 0, 1, 0),
            ("test", "customer_id", 1, 0, 2, 0, 1, 0),
            ("test", "terminal_id", 2, 1, 2, 1, 1, 1),
        ],
    )


def test_experiment_health_counts_stuck_runs_and_failures_since_last_success(run):
    runs = table(
        "experiment status started_at ended_at",
        *[
            ("a", "FAILED", june_timestamp(1), june_timestamp(1, 1)),
            ("a", "FINISHED", june_timestamp(2), june_timestamp(2, 0, 10)),
        ],
        *[
            ("a", "FAILED", june_timestamp(3), june_timestamp(3, 1)),
            ("a", "RUNNING", june_timestamp(4), None),
        ],
        *[
            ("b", "FAILED", june_timestamp(9), june_timestamp(9)),
            ("b", "RUNNING", june_timestamp(10), None),
        ],
    )
    expected = [
        ("a", 4, 1, 2, 1, 600.0, june_timestamp(2), 1, 8),
        ("b", 2, 0, 1, 0, None, None, 1, None),
    ]
    assert_same_rows(run(tracking.experiment_health, training_runs=runs), expected)


def test_feature_drift_psi_uses_right_inclusive_bins(run):
    train_rows = [
        (june_timestamp(1) - MICROSECOND, amount)
        for amount in (1.0, 1.0, 2.0, 2.0, math.nan, None)
    ]
    held_out_rows = [
        (june_timestamp(1), 1.0),
        (june_timestamp(1), 1.5),
        (june_timestamp(8), 2.0),
        (june_timestamp(15), 3.0),
    ]
    drift_df = run(
        data_quality.feature_drift_psi,
        tx_features=table("tx_datetime tx_amount", *train_rows, *held_out_rows),
    )
    psi_per_changed_bin = (0.5 - 0.0001) * math.log(0.5 / 0.0001)
    expected = [
        ("validation", "tx_amount", 4, 2, 0.0),
        ("test", "tx_amount", 4, 2, 2 * psi_per_changed_bin),
    ]
    assert drift_df.count() == 38
    assert_same_rows(drift_df.filter("psi IS NOT NULL"), expected)


def test_rolling_splits_have_inclusive_lower_bounds(run):
    rows = table(
        "tx_datetime tx_fraud",
        (june_timestamp(1), 1),
        (june_timestamp(1), None),
        (june_timestamp(1), 0),
        (june_timestamp(1, 6), 0),
        (june_timestamp(8, 6), 1),
    )
    rows += table("tx_datetime tx_fraud", (june_timestamp(15, 6), 0), (None, 1))
    assert_same_rows(
        run(preparation.rolling_split_plan, tx_features=rows),
        [
            (
                date(2024, 6, 1),
                june_timestamp(-13, 6),
                june_timestamp(-6, 6),
                0,
                0,
                4,
                0,
                None,
                None,
            ),
            (
                date(2024, 6, 8),
                june_timestamp(-6, 6),
                june_timestamp(1, 6),
                0,
                3,
                2,
                0,
                None,
                None,
            ),
            (
                date(2024, 6, 15),
                june_timestamp(1, 6),
                june_timestamp(8, 6),
                3,
                1,
                2,
                1,
                0.75,
                1.5,
            ),
        ],
    )


def test_breach_streak_ends_when_fpr_equals_cap_or_date_is_missing(run):
    fp_tn_counts_by_day = {1: (1, 1), 2: (1, 3), 3: (1, 19), 4: (1, 0), 6: (2, 8)}
    rows = [
        (june_timestamp(day), 0, score)
        for day, (fp, tn) in fp_tn_counts_by_day.items()
        for score in [0.5] * fp + [0.49] * tn
    ]
    score_log = answers(
        "tx_datetime tx_fraud score", *rows, (june_timestamp(5), 1, 0.9)
    )
    assert_same_rows(
        run(
            monitoring.fpr_cap_breach_streaks,
            score_log=score_log,
            training_runs=[SERVING_RUN],
        ),
        [
            ("r", date(2024, 6, 1), date(2024, 6, 2), 2, 6, 2, 0.5),
            ("r", date(2024, 6, 4), date(2024, 6, 4), 1, 1, 1, 1.0),
            ("r", date(2024, 6, 6), date(2024, 6, 6), 1, 10, 2, 0.2),
        ],
    )


def test_fraud_counts_as_missed_only_strictly_before_first_detection(run):
    score_log = answers(
        "customer_id tx_id tx_datetime tx_fraud score",
        *[(1, 1, june_timestamp(1), 1, 0.1), (1, 1, june_timestamp(1), 1, 0.1)],
        *[
            (1, 2, june_timestamp(1, 0, 5), 1, 0.2),
            (1, 3, june_timestamp(1, 0, 5), 1, 0.5),
        ],
        *[(2, 4, june_timestamp(1), 0, 0.9), (2, 5, june_timestamp(2), 1, 0.4)],
    )
    assert_same_rows(
        run(
            monitoring.fraud_detection_delay,
            score_log=score_log,
            training_runs=[SERVING_RUN],
        ),
        [
            ("r", 1, june_timestamp(1), june_timestamp(1, 0, 5), 300.0, 3, 1),
            ("r", 2, june_timestamp(2), None, None, 1, 1),
        ],
    )


def test_score_drift_ks_groups_tied_scores(run):
    validation_rows = [
        (june_timestamp(1), 0.1),
        (june_timestamp(1), 0.5),
        (june_timestamp(2), 0.5),
        (june_timestamp(8) - MICROSECOND, 0.5),
    ]
    score_log = answers(
        "tx_datetime score",
        (june_timestamp(1) - MICROSECOND, 0.0),
        *validation_rows,
        (june_timestamp(8), 0.5),
        (june_timestamp(15), 0.9),
    )
    assert_same_rows(
        run(monitoring.score_drift_ks, score_log=score_log),
        [("r", 4, 2, 0.4, 0.7, 0.5)],
    )


def test_finest_threshold_allows_fpr_equal_to_cap(run):
    non_fraud_rows = [
        (june_timestamp(1), 0, score) for score in [0.8] + [0.6] * 5 + [0.1] * 94
    ]
    score_log = answers(
        "tx_datetime tx_fraud score",
        *non_fraud_rows,
        *[(june_timestamp(2), 1, score) for score in (0.9, 0.7, 0.3)],
        (june_timestamp(15), 0, 1.0),
    )
    expected = [
        ("r", 1, 0.9, 1 / 3, 0.0),
        ("r", 10, 0.7, 2 / 3, 0.01),
        ("r", 50, 0.7, 2 / 3, 0.01),
    ]
    assert_same_rows(
        run(evaluation.finest_threshold_under_caps, score_log=score_log), expected
    )
