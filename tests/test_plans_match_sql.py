"""Check that every plan with an exact result matches its DuckDB statement in rows, column names and types."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from txrisk.cli import plans

SQL_STATEMENTS = {
    name: statement
    for name, plan in plans().items()
    if find_spec(f"{plan.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}

# Plans that return rows or write tables even when the input is empty.
EMPTY_INPUT_PLANS = [
    "split_summary",
    "scaler_statistics",
    "feature_drift_psi",
    "feature_correlations",
    "feature_label_separation",
    "feature_rule_violations",
    "stored_feature_parity",
    "build_feature_table",
    "fraud_rings",
    "stream_customer_state",
]


def test_every_sql_statement_has_matching_plan():
    modules = {
        import_module(f"{plans()[name].__module__}_sql") for name in SQL_STATEMENTS
    }
    shared_names = set(vars(import_module("txrisk.plans.shared_sql")))
    public_names = {
        name.lower()
        for module in modules
        for name, value in vars(module).items()
        if isinstance(value, str)
        and not name.startswith("_")
        and name not in shared_names
    }
    assert public_names == set(SQL_STATEMENTS)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql_on_realistic_data(spark, data_dir, name):
    assert_matches_sql(plans()[name](spark, data_dir), SQL_STATEMENTS[name], data_dir)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql_on_edge_cases_and_hot_keys(spark, odd_dir, name):
    assert_matches_sql(plans()[name](spark, odd_dir), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_PLANS)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(plans()[name](spark, empty_dir), SQL_STATEMENTS[name], empty_dir)
