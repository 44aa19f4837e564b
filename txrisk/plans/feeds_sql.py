"""DuckDB SQL equivalents of the `feeds` plans."""

from txrisk.plans.shared_sql import (
    CLEAN_TRANSACTIONS_CTE,
    CUSTOMER_WINDOWS,
    VERDICTS_CTE,
)

INGEST_RAW_TRANSACTIONS = """
SELECT tx_id, count(*) AS n_deliveries,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN tx_datetime IS NULL THEN 'no_time'
            WHEN isfinite(tx_amount) THEN 'accepted' ELSE 'bad_amount' END AS outcome,
       tx_datetime::DATE AS tx_date, (epoch_us(received_at) - epoch_us(tx_datetime)) / 1e6 AS delay_seconds
FROM card_transactions GROUP BY ALL"""

BUILD_FEATURE_TABLE = f"""
WITH {CLEAN_TRANSACTIONS_CTE}
SELECT tx_id, customer_id, terminal_id, tx_datetime, tx_fraud, tx_amount,
       (epoch_us(tx_datetime) - epoch_us(TIMESTAMP '2024-01-01')) / 1e6 AS tx_time_seconds,
       floor(tx_time_seconds / 86400)::BIGINT AS tx_time_days,
       round(sum(tx_amount) OVER today, 4) AS customer_amount_sum_today,
       count(*) OVER today AS customer_tx_count_today,
       customer_amount_sum_today / customer_tx_count_today AS customer_avg_amount_today,
       count(*) OVER last_5m AS customer_tx_count_5m,
       count(*) OVER last_1h AS customer_tx_count_1h,
       round(sum(tx_amount) OVER last_5m, 4) AS customer_amount_sum_5m,
       round(sum(tx_amount) OVER last_1h, 4) AS customer_amount_sum_1h,
       count(DISTINCT terminal_id) OVER last_5m AS customer_unique_terminals_5m,
       count(DISTINCT terminal_id) OVER last_1h AS customer_unique_terminals_1h,
       count(DISTINCT terminal_id) OVER last_24h AS customer_unique_terminals_24h,
       customer_unique_terminals_5m / customer_tx_count_5m AS customer_terminal_diversity_5m,
       customer_unique_terminals_1h / customer_tx_count_1h AS customer_terminal_diversity_1h,
       (row_number() OVER in_order > 1)::INT AS customer_has_prev_tx,
       coalesce((epoch_us(tx_datetime) - epoch_us(lag(tx_datetime) OVER in_order)) / 1e6, 0)
           AS customer_seconds_since_prev_tx,
       round(sin(2 * pi() * hour(tx_datetime) / 24), 6) AS hour_sin,
       round(cos(2 * pi() * hour(tx_datetime) / 24), 6) AS hour_cos
FROM clean {CUSTOMER_WINDOWS}"""

FEATURE_TABLE_LATE_UPSERT = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
loaded AS (
    SELECT *, CASE WHEN received_at < (SELECT max(received_at) FROM card_transactions) - INTERVAL 14 DAY THEN 1
                   WHEN received_at < (SELECT max(received_at) FROM card_transactions) - INTERVAL 7 DAY THEN 2
                   ELSE 3 END AS load_number
    FROM clean),
when_loaded AS (
    SELECT own.tx_id, own.load_number, count(*) AS count_today_when_loaded
    FROM loaded AS own JOIN loaded AS other
      ON other.customer_id = own.customer_id AND other.tx_datetime::DATE = own.tx_datetime::DATE
     AND other.load_number <= own.load_number AND (other.tx_datetime, other.tx_id) <= (own.tx_datetime, own.tx_id)
    GROUP BY ALL)
SELECT when_loaded.*, customer_tx_count_today, customer_seconds_since_prev_tx, customer_tx_count_5m,
       customer_amount_sum_1h, customer_unique_terminals_24h
FROM when_loaded JOIN ({BUILD_FEATURE_TABLE}) USING (tx_id)"""

LATE_ARRIVAL_IMPACT = f"""
WITH {CLEAN_TRANSACTIONS_CTE},
moments AS (SELECT customer_id, tx_datetime AS previous_at, min(received_at) AS gap_known_at FROM clean GROUP BY ALL),
needs AS (
    SELECT *, max(received_at) OVER last_24h AS windows_known_at, lag(tx_datetime) OVER in_order AS previous_at
    FROM clean {CUSTOMER_WINDOWS}),
waits AS (
    SELECT *, (epoch_us(greatest(windows_known_at, gap_known_at)) - epoch_us(received_at)) / 1e6 AS wait
    FROM needs LEFT JOIN moments USING (customer_id, previous_at))
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_transactions, count(*) FILTER (wait > 0) AS n_incomplete,
       count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 1 AND wait > 0) AS n_fraud_incomplete,
       max(wait) AS longest_wait_seconds
FROM waits GROUP BY tx_date"""

LEGACY_EXPORT_BACKFILL = f"""
WITH spelled AS (SELECT *, replace(trim(tx_datetime, ' '), 'T', ' ') AS spelling FROM tx_features_legacy),
parsed AS (SELECT * REPLACE (try_strptime(spelling, '%Y-%m-%d %H:%M:%S') AS tx_datetime) FROM spelled),
transactions AS (
    SELECT DISTINCT tx_id, customer_id, terminal_id, tx_datetime, tx_amount FROM parsed
    WHERE strftime(tx_datetime, '%Y-%m-%d %H:%M:%S') = spelling AND year(tx_datetime) > 0
      AND customer_id IS NOT NULL AND isfinite(tx_amount))
SELECT *, count(*) OVER last_5m AS customer_tx_count_5m,
       round(sum(tx_amount) OVER last_5m, 4) AS customer_amount_sum_5m,
       count(DISTINCT terminal_id) OVER last_5m AS customer_unique_terminals_5m,
       customer_unique_terminals_5m / customer_tx_count_5m AS customer_terminal_diversity_5m
FROM transactions {CUSTOMER_WINDOWS}"""

MERGE_LATE_LABELS = f"""
WITH {VERDICTS_CTE}
SELECT tx_id, stored.tx_fraud AS old_label, coalesce(is_fraud, stored.tx_fraud) AS tx_fraud, report_id,
       coalesce(is_fraud, stored.tx_fraud) IS DISTINCT FROM stored.tx_fraud AS changed
FROM tx_features AS stored LEFT JOIN verdicts USING (tx_id)"""

LABEL_ARRIVAL_DELAY = """
WITH times AS (
    SELECT tx_id, min(tx_datetime) AS happened_at
    FROM (SELECT tx_id, tx_datetime FROM tx_features UNION ALL SELECT tx_id, tx_datetime FROM card_transactions)
    GROUP BY tx_id HAVING happened_at IS NOT NULL),
delays AS (
    SELECT DISTINCT report_id, coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown') AS channel,
           (epoch_us(reported_at) - epoch_us(happened_at)) / 1e6 AS delay
    FROM fraud_reports JOIN times USING (tx_id) WHERE is_fraud = 1)
SELECT channel, count(*) AS n_reports, count(*) FILTER (delay < 0) AS n_early,
       count(*) FILTER (delay > 604800) AS n_after_7_days,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM delays GROUP BY channel"""

_LABEL_AFTER = """coalesce((
    SELECT report.is_fraud FROM fraud_reports AS report
    WHERE report.tx_id = stored.tx_id AND report.is_fraud IN (0, 1)
      AND report.reported_at <= stored.tx_datetime + INTERVAL {} DAY
    ORDER BY report.reported_at DESC, report.report_id DESC LIMIT 1), tx_fraud)"""

DAILY_LABEL_MATURITY = f"""
WITH {VERDICTS_CTE},
judged AS (
    SELECT stored.*, coalesce(is_fraud, tx_fraud) AS final, final IS DISTINCT FROM tx_fraud AS overturned,
           {_LABEL_AFTER.format(7)} AS in_validation, {_LABEL_AFTER.format(14)} AS in_train
    FROM tx_features AS stored LEFT JOIN verdicts USING (tx_id) WHERE tx_datetime IS NOT NULL)
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_rows, count(*) FILTER (tx_fraud = 1) AS n_fraud_delivered,
       count(*) FILTER (final = 1) AS n_fraud_final,
       count(*) FILTER (overturned) AS n_overturned,
       count(*) FILTER (overturned AND in_validation IS DISTINCT FROM final) AS n_wrong_in_validation,
       count(*) FILTER (overturned AND in_train IS DISTINCT FROM final) AS n_wrong_in_train
FROM judged GROUP BY tx_date"""

TERMINAL_RISK_FEATURES = """
WITH placed AS (
    SELECT DISTINCT tx_id, terminal_id, tx_datetime FROM (FROM tx_features UNION ALL BY NAME FROM card_transactions)
    WHERE terminal_id IS NOT NULL AND tx_datetime IS NOT NULL),
standing AS (
    SELECT tx_id, is_fraud, reported_at,
           lead(reported_at, 1, 'infinity') OVER (PARTITION BY tx_id ORDER BY reported_at, report_id) AS overruled_at
    FROM fraud_reports WHERE is_fraud IN (0, 1))
SELECT own.*, count(other.tx_id) AS terminal_tx_count_30d, count(*) FILTER (is_fraud = 1) AS terminal_fraud_count_30d,
       terminal_fraud_count_30d / greatest(terminal_tx_count_30d, 1) AS terminal_risk_30d
FROM placed AS own
LEFT JOIN placed AS other
  ON other.terminal_id = own.terminal_id
 AND other.tx_datetime < own.tx_datetime AND other.tx_datetime >= own.tx_datetime - INTERVAL 30 DAY
LEFT JOIN standing
  ON standing.tx_id = other.tx_id AND reported_at < own.tx_datetime AND overruled_at >= own.tx_datetime
GROUP BY own.tx_id, own.terminal_id, own.tx_datetime"""
