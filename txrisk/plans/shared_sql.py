"""Shared SQL fragments for the DuckDB reference queries.

The queries favour simple formulations, such as self-joins and unpartitioned windows, over performance,
so that they stay independent of the Spark implementations they validate.
"""

from txrisk.schema import FEATURES, INPUTS, RATIOS

_SPLIT_NAME_EXPR = """CASE WHEN tx_datetime >= latest - INTERVAL 7 DAY THEN 'test'
                 WHEN tx_datetime >= latest - INTERVAL 14 DAY THEN 'validation'
                 WHEN tx_datetime IS NOT NULL THEN 'train' END"""

_RATIO_COLUMNS = ", ".join(
    f"{a}::DOUBLE / nullif({b}::DOUBLE + 1, 0) AS {name}"
    for name, (a, b) in RATIOS.items()
)
_FEATURE_STRUCTS = ", ".join(
    f"{{'feature': '{name}', 'value': {name}::DOUBLE}}" for name in FEATURES
)

# `featured`: the feature export plus ratios, `bad` (names of null or NaN features), `valid` and `split_name`.
# `feature_values`: `featured` unpivoted to one row per feature. `feature_names`: the features in vector order.
FEATURE_CTES = f"""
with_ratios AS (SELECT *, {_RATIO_COLUMNS}, max(tx_datetime) OVER () AS latest FROM tx_features),
listed AS (
    SELECT *, [{_FEATURE_STRUCTS}] AS cells, [c.feature FOR c IN cells IF c.value IS NULL OR isnan(c.value)] AS bad
    FROM with_ratios),
featured AS (SELECT *, len(bad) = 0 AS valid, {_SPLIT_NAME_EXPR} AS split_name FROM listed),
feature_names AS (
    SELECT feature, (place - 1)::INT AS feature_index, feature IN {INPUTS} AS is_input
    FROM unnest({list(FEATURES)}) WITH ORDINALITY AS names(feature, place)),
feature_values AS (SELECT split_name, valid, tx_fraud, unnest(cells, recursive := true) FROM featured)"""

# `scored`: score log rows with a valid `fraud_score`. `labelled`: the subset with a valid label.
SCORE_CTES = f"""
answers AS (SELECT *, probability[2] AS fraud_score, max(tx_datetime) OVER () AS latest FROM score_log),
scored AS (SELECT *, {_SPLIT_NAME_EXPR} AS split_name FROM answers WHERE fraud_score BETWEEN 0 AND 1 AND NOT isnan(fraud_score)),
labelled AS (SELECT * FROM scored WHERE tx_fraud IN (0, 1))"""

# `policies`: every run with its policy JSON as `document` (null if malformed) and its `threshold`.
POLICY_CTES = """
documents AS (
    SELECT run_id, policy_json, if(json_valid(policy_json), policy_json, NULL) AS document FROM training_runs),
policies AS (
    SELECT *, if(json_type(document, '$.threshold') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
                 try_cast(document ->> '$.threshold' AS DOUBLE), NULL) AS threshold
    FROM documents)"""

# `served`: valid scores from runs with a threshold; `flagged` marks scores at or above it.
SERVED_SCORE_CTES = f"""{SCORE_CTES}, {POLICY_CTES},
served AS (
    SELECT scored.*, fraud_score >= threshold AS flagged
    FROM scored JOIN policies USING (run_id) WHERE threshold IS NOT NULL)"""

# `verdicts`: the latest fraud report with a valid label for each transaction.
VERDICTS_CTE = """
verdicts AS (
    SELECT tx_id, report_id, reported_at, is_fraud FROM fraud_reports WHERE is_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY reported_at DESC, report_id DESC) = 1)"""

# `clean`: valid, deduplicated transactions from the raw feed.
CLEAN_TRANSACTIONS_CTE = """
clean AS (
    SELECT DISTINCT * FROM card_transactions
    WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL AND isfinite(tx_amount))"""

# Per-customer windows ordered by event time: cumulative, cumulative within the day, and trailing 5m, 1h and 24h.
CUSTOMER_WINDOWS = """
WINDOW in_order AS (PARTITION BY customer_id ORDER BY tx_datetime, tx_id),
       today AS (PARTITION BY customer_id, tx_datetime::DATE ORDER BY tx_datetime, tx_id),
       last_5m AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE 299999999 PRECEDING),
       last_1h AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE 3599999999 PRECEDING),
       last_24h AS (PARTITION BY customer_id ORDER BY epoch_us(tx_datetime) RANGE 86399999999 PRECEDING)"""
