"""DuckDB SQL for the expected output of the `streams` plans after all available input is processed."""

from txrisk.plans.feeds_sql import BUILD_FEATURE_TABLE
from txrisk.plans.shared_sql import (
    CLEAN_TRANSACTIONS_CTE,
    FEATURE_CTES,
    SCORE_CTES,
    SERVED_SCORE_CTES,
)
from txrisk.schema import RATIOS

STREAM_INGEST_TRANSACTIONS = f"WITH {CLEAN_TRANSACTIONS_CTE} FROM clean"

STREAM_VELOCITY_FEATURES = f"""
SELECT tx_id, customer_id, customer_tx_count_5m, customer_tx_count_1h, customer_amount_sum_5m, customer_amount_sum_1h,
       customer_unique_terminals_5m, customer_unique_terminals_1h
FROM ({BUILD_FEATURE_TABLE})"""

STREAM_CUSTOMER_STATE = f"""
SELECT customer_id, count(*) OVER (PARTITION BY customer_id) AS n_transactions, tx_id AS last_tx_id,
       tx_datetime AS last_tx_datetime, customer_tx_count_today AS count_today,
       customer_amount_sum_today AS amount_today,
       customer_unique_terminals_24h AS terminals_24h
FROM ({BUILD_FEATURE_TABLE})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY tx_datetime DESC, tx_id DESC) = 1"""

STREAM_TRAINING_STATISTICS = f"""
WITH {FEATURE_CTES}
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_rows, count(*) FILTER (tx_fraud = 1) AS n_fraud,
       count(*) FILTER (tx_fraud = 0) AS n_legit, count(*) FILTER (valid) AS n_valid,
       {", ".join(f"avg({name}) FILTER (valid) AS mean_{name}" for name in RATIOS)}
FROM featured WHERE tx_datetime IS NOT NULL GROUP BY tx_date"""

STREAM_HOURLY_ALERT_RATES = f"""
WITH {SERVED_SCORE_CTES}
SELECT run_id, date_trunc('hour', tx_datetime) AS hour_start, count(*) AS n_scored,
       count(*) FILTER (flagged) AS n_flagged,
       n_flagged / n_scored AS alert_rate, avg(flagged::INT) FILTER (tx_fraud = 0) AS fpr,
       20 * count(*) FILTER (flagged AND tx_fraud = 0) > count(*) FILTER (tx_fraud = 0) AS over_cap
FROM (SELECT DISTINCT ON (score_id) * FROM served) WHERE tx_datetime IS NOT NULL GROUP BY run_id, hour_start"""

STREAM_MATCH_REPORTS = f"""
WITH {SCORE_CTES}
SELECT DISTINCT score_id, report_id, run_id, tx_id, fraud_score, is_fraud,
       (epoch_us(reported_at) - epoch_us(scored_at)) / 1e6 AS wait_seconds
FROM scored JOIN fraud_reports USING (tx_id)
WHERE is_fraud IN (0, 1) AND reported_at BETWEEN scored_at AND scored_at + INTERVAL 7 DAY"""
