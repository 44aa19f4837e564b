"""SQL feature definitions and row validation checks for the feature table.

Features are defined as SQL strings so that DataFrame code and the first stage of a saved model
pipeline share the same definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txrisk.schema import FEATURES, LABEL_COLUMN, RATIOS


def feature_sql(name: str) -> str:
    """Return the SQL expression for a feature as a double. Division by zero yields null instead of an error."""
    if name not in RATIOS:
        return f"double({name})"
    numerator, denominator = RATIOS[name]
    return f"try_divide(double({numerator}), double({denominator}) + 1.0D)"


def feature_columns() -> list[Column]:
    return [F.expr(f"{feature_sql(name)} AS {name}") for name in FEATURES]


def feature_array(names: Sequence[str] = FEATURES) -> Column:
    return F.expr(f"array({', '.join(feature_sql(name) for name in names)})")


def is_valid() -> Column:
    """Check that no feature in the row is null or NaN. The result is never null."""
    return F.expr(f"({' AND '.join(_is_number(name) for name in FEATURES)}) IS TRUE")


def bad_features() -> Column:
    """Return the names of the row's null or NaN features, in feature vector order."""
    invalid_names_sql = ", ".join(
        f"if({_is_number(name)}, NULL, '{name}')" for name in FEATURES
    )
    return F.expr(f"array_compact(array({invalid_names_sql}))")


def is_fraud() -> Column:
    return F.col(LABEL_COLUMN) == 1


def is_legit() -> Column:
    return F.col(LABEL_COLUMN) == 0


def is_labelled() -> Column:
    return F.col(LABEL_COLUMN).isin(0, 1)


def _is_number(name: str) -> str:
    """Return a SQL predicate that is null for null and false for NaN, which Spark orders above infinity."""
    return f"{feature_sql(name)} <= double('Infinity')"
