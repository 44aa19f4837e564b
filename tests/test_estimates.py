"""Check that sketch-based estimates stay within their stated error bounds."""

from datetime import timedelta

import pytest

from tests.support import load_reference_features, collect_rows
from txrisk.plans import data_quality
from txrisk.schema import FEATURES


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    rows = load_reference_features(folder).query("valid and split_name == 'train'")
    quantiles = sorted(
        collect_rows(data_quality.approx_feature_quantiles(spark, folder))
    )
    assert [row[:3] for row in quantiles] == [
        (name, k, len(rows)) for name in sorted(FEATURES) for k in range(1, 32)
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (row[0], row[3], row[1]))
    for feature, k, n_rows, value in quantiles:
        assert (rows[feature] == value).any()
        assert (rows[feature] < value).sum() <= (k / 32 + 0.001) * n_rows + 1
        assert (rows[feature] <= value).sum() >= (k / 32 - 0.001) * n_rows - 1


def test_approx_customer_and_terminal_counts_are_within_five_percent(spark, folder):
    rows = load_reference_features(folder).dropna(subset="tx_datetime")
    dates = rows.tx_datetime.dt.date
    daily_counts = collect_rows(data_quality.approx_active_customers(spark, folder))
    assert sorted(day for day, *_ in daily_counts) == sorted(set(dates))
    for day, n_rows, *estimates in daily_counts:
        windows = rows[dates == day], rows[dates.between(day - timedelta(days=6), day)]
        exact = [
            window[column].nunique()
            for window in windows
            for column in ("customer_id", "terminal_id")
        ]
        assert n_rows == len(windows[0])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)
