"""Expressions for parsing decision policies and converting class probabilities to predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAUD_INDEX = 1

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_POLICY_SCHEMA = (
    "struct<threshold: variant, comparison: variant, max_validation_fpr: variant>"
)
_JSON_NUMBER = "^(BIGINT|DECIMAL|DOUBLE)"
_JSON_STRING = "^STRING"


def fraud_score(probability: Column) -> Column:
    """Return the fraud probability from a [legit, fraud] array, or null if it is missing or outside [0, 1]."""
    score = F.get(probability, FRAUD_INDEX)
    return F.when(score.between(0.0, 1.0), score)


def prediction(score: Column, threshold: Column) -> Column:
    """Return 1.0 if the score is at or above the threshold, 0.0 if below, or null if either is null."""
    return (score >= threshold).cast("double")


def parse_policy(policy_json: Column) -> Column:
    """Parse a policy into a struct for `json_number` and `json_string`; null unless it is a single JSON object.

    Spark stops parsing after the first JSON value and ignores trailing text. To reject such input, the
    document is wrapped in an object and, separately, in an array: no trailing text is valid in both.
    """
    wrapped_object = F.concat(F.lit('{"policy":'), policy_json, F.lit("}"))
    wrapped_array = F.concat(F.lit("["), policy_json, F.lit("]"))
    parsed = F.from_json(
        wrapped_object, f"policy {_POLICY_SCHEMA}, error string", _STRICT_JSON_OPTIONS
    )
    return F.when(
        parsed["error"].isNull() & (F.json_array_length(wrapped_array) == 1),
        parsed["policy"],
    )


def json_number(field: Column) -> Column:
    """Cast a JSON number to double. Other types, including quoted numbers and booleans, return null."""
    return F.when(
        F.schema_of_variant(field).rlike(_JSON_NUMBER), field.try_cast("double")
    )


def json_string(field: Column) -> Column:
    return F.when(
        F.schema_of_variant(field).rlike(_JSON_STRING), field.try_cast("string")
    )
