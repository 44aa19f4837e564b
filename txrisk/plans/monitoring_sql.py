"""DuckDB SQL equivalents of the `monitoring` plans."""

from txrisk.plans.shared_sql import (
    POLICY_CTES,
    SCORE_CTES,
    SERVED_SCORE_CTES,
    VERDICTS_CTE,
)

APPLY_DECISION_POLICY = f"""
WITH {POLICY_CTES}
SELECT DISTINCT score_id, run_id, tx_id,
       if(probability[2] BETWEEN 0 AND 1 AND NOT isnan(probability[2]), probability[2], NULL) AS fraud_score,
       threshold, (fraud_score >= threshold)::DOUBLE AS prediction
FROM score_log LEFT JOIN policies USING (run_id)"""

DAILY_POLICY_PERFORMANCE = f"""
WITH {SERVED_SCORE_CTES},
dated AS (
    SELECT *, tx_fraud = 1 AS fraud, if(isfinite(tx_amount), tx_amount, 0) AS amount
    FROM served WHERE tx_fraud IN (0, 1) AND tx_datetime IS NOT NULL)
SELECT run_id, tx_datetime::DATE AS tx_date,
       count(*) FILTER (fraud AND flagged) AS tp, count(*) FILTER (NOT fraud AND flagged) AS fp,
       count(*) FILTER (fraud AND NOT flagged) AS fn, count(*) FILTER (NOT fraud AND NOT flagged) AS tn,
       tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr,
       round(sum(if(fraud AND flagged, amount, 0)), 4) AS amount_caught,
       round(sum(if(fraud AND NOT flagged, amount, 0)), 4) AS amount_missed,
       round(sum(if(NOT fraud AND flagged, amount, 0)), 4) AS amount_blocked
FROM dated GROUP BY run_id, tx_date"""

FPR_CAP_BREACH_STREAKS = f"""
WITH {SERVED_SCORE_CTES},
breaches AS (
    SELECT run_id, tx_datetime::DATE AS day, count(*) AS legit, count(*) FILTER (flagged) AS alerts
    FROM served WHERE tx_fraud = 0 AND tx_datetime IS NOT NULL GROUP BY run_id, day HAVING 20 * alerts > legit),
starts AS (SELECT *, if(lag(day) OVER (PARTITION BY run_id ORDER BY day) = day - 1, NULL, day) AS began FROM breaches),
streaks AS (SELECT *, max(began) OVER (PARTITION BY run_id ORDER BY day) AS first_date FROM starts)
SELECT run_id, first_date, max(day) AS last_date, count(*)::INT AS n_days, sum(legit)::BIGINT AS n_legit,
       sum(alerts)::BIGINT AS n_flagged, max(alerts / legit) AS worst_fpr
FROM streaks GROUP BY run_id, first_date"""

SEGMENT_ERROR_RATES = f"""
WITH {SERVED_SCORE_CTES},
segments AS (
    SELECT *, CASE WHEN tx_amount IS NULL OR NOT isfinite(tx_amount) THEN 'unknown' WHEN tx_amount < 0 THEN 'refund'
                   WHEN tx_amount < 10 THEN 'small' WHEN tx_amount < 100 THEN 'medium' ELSE 'large' END AS band,
              CASE WHEN tx_datetime IS NULL THEN 'unknown' WHEN hour(tx_datetime) < 6 THEN 'night'
                   WHEN hour(tx_datetime) < 12 THEN 'morning' WHEN hour(tx_datetime) < 18 THEN 'afternoon'
                   ELSE 'evening' END AS part
    FROM served WHERE tx_fraud IN (0, 1))
SELECT run_id, coalesce(band, 'all') AS amount_band, coalesce(part, 'all') AS day_part,
       count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_legit,
       avg(flagged::INT) FILTER (tx_fraud = 1) AS recall, avg(flagged::INT) FILTER (tx_fraud = 0) AS fpr
FROM segments GROUP BY run_id, CUBE (band, part)"""

METRICS_AFTER_LABEL_CORRECTIONS = f"""
WITH {SERVED_SCORE_CTES}, {VERDICTS_CTE},
judged AS (SELECT *, coalesce(is_fraud, tx_fraud) AS corrected FROM served LEFT JOIN verdicts USING (tx_id))
SELECT run_id, count(*) AS n_rows, count(*) FILTER (corrected IS DISTINCT FROM tx_fraud) AS n_relabelled,
       avg(flagged::INT) FILTER (tx_fraud = 1) AS recall_before, avg(flagged::INT) FILTER (tx_fraud = 0) AS fpr_before,
       avg(flagged::INT) FILTER (corrected = 1) AS recall_after, avg(flagged::INT) FILTER (corrected = 0) AS fpr_after
FROM judged GROUP BY run_id"""

CHAMPION_CHALLENGER = f"""
WITH {SERVED_SCORE_CTES},
kept AS (
    FROM served WHERE tx_fraud IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY run_id, tx_id ORDER BY score_id DESC) = 1)
SELECT a.run_id AS run_a, b.run_id AS run_b,
       count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_legit,
       count(*) FILTER (tx_fraud = 1 AND a.flagged AND b.flagged) AS fraud_both,
       count(*) FILTER (tx_fraud = 1 AND a.flagged AND NOT b.flagged) AS fraud_only_a,
       count(*) FILTER (tx_fraud = 1 AND NOT a.flagged AND b.flagged) AS fraud_only_b,
       count(*) FILTER (tx_fraud = 0 AND a.flagged AND b.flagged) AS legit_both,
       count(*) FILTER (tx_fraud = 0 AND a.flagged AND NOT b.flagged) AS legit_only_a,
       count(*) FILTER (tx_fraud = 0 AND NOT a.flagged AND b.flagged) AS legit_only_b
FROM kept AS a JOIN kept AS b USING (tx_id, tx_fraud) WHERE a.run_id < b.run_id GROUP BY run_a, run_b"""

SCORE_DRIFT_KS = f"""
WITH {SCORE_CTES},
shares AS (
    SELECT *, count(*) FILTER (split_name = 'validation') OVER upwards
                  / count(*) FILTER (split_name = 'validation') OVER whole
              - count(*) FILTER (split_name = 'test') OVER upwards
                  / count(*) FILTER (split_name = 'test') OVER whole AS gap
    FROM scored WINDOW whole AS (PARTITION BY run_id), upwards AS (PARTITION BY run_id ORDER BY fraud_score))
SELECT run_id, count(*) FILTER (split_name = 'validation') AS n_validation,
       count(*) FILTER (split_name = 'test') AS n_test,
       avg(fraud_score) FILTER (split_name = 'validation') AS mean_validation,
       avg(fraud_score) FILTER (split_name = 'test') AS mean_test, max(abs(gap)) AS ks
FROM shares GROUP BY run_id HAVING n_validation > 0 AND n_test > 0"""

DAILY_REVIEW_QUEUE = f"""
WITH {SCORE_CTES},
customers AS (
    SELECT run_id, tx_datetime::DATE AS tx_date, customer_id, max(fraud_score) AS top_score,
           coalesce(bool_or(tx_fraud = 1), false) AS had_fraud
    FROM scored WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL GROUP BY ALL)
SELECT run_id, tx_date, (row_number() OVER queue)::INT AS place, customer_id, top_score, had_fraud,
       avg(had_fraud::INT) OVER queue AS precision_so_far
FROM customers WINDOW queue AS (PARTITION BY run_id, tx_date ORDER BY top_score DESC, customer_id)
QUALIFY place <= 100"""

CUSTOMER_ALERT_CASES = f"""
WITH {SERVED_SCORE_CTES},
alerts AS (
    SELECT *, if(tx_datetime <= lag(tx_datetime) OVER in_order + INTERVAL 1 HOUR, NULL, tx_datetime) AS opens
    FROM served WHERE flagged AND customer_id IS NOT NULL AND tx_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY run_id, customer_id ORDER BY tx_datetime)),
cases AS (SELECT *, max(opens) OVER (PARTITION BY run_id, customer_id ORDER BY tx_datetime) AS opened_at FROM alerts)
SELECT run_id, customer_id, opened_at, max(tx_datetime) AS closed_at, count(DISTINCT tx_id) AS n_transactions,
       count(DISTINCT tx_id) FILTER (tx_fraud = 1) AS n_fraud, max(fraud_score) AS top_score
FROM cases GROUP BY ALL"""

FRAUD_DETECTION_DELAY = f"""
WITH {SERVED_SCORE_CTES},
frauds AS (
    SELECT *, min(tx_datetime) OVER customer AS first_fraud_at,
           min(tx_datetime) FILTER (flagged) OVER customer AS first_caught_at
    FROM served WHERE tx_fraud = 1 AND customer_id IS NOT NULL AND tx_datetime IS NOT NULL
    WINDOW customer AS (PARTITION BY run_id, customer_id))
SELECT run_id, customer_id, first_fraud_at, first_caught_at,
       (epoch_us(first_caught_at) - epoch_us(first_fraud_at)) / 1e6 AS delay_seconds, count(DISTINCT tx_id) AS n_fraud,
       count(DISTINCT tx_id) FILTER (first_caught_at IS NULL OR tx_datetime < first_caught_at) AS n_missed_before
FROM frauds GROUP BY ALL"""

FRAUD_RINGS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, terminal_id, tx_id FROM tx_features
    WHERE tx_fraud = 1 AND customer_id IS NOT NULL AND terminal_id IS NOT NULL),
edges AS (
    SELECT 'customer ' || customer_id AS source, 'terminal ' || terminal_id AS target FROM links
    UNION SELECT 'terminal ' || terminal_id, 'customer ' || customer_id FROM links),
reached AS (
    SELECT DISTINCT customer_id AS origin, 'customer ' || customer_id AS node FROM links
    UNION SELECT origin, target FROM reached JOIN edges ON node = source),
members AS (
    SELECT customer_id, min(origin) AS ring_id
    FROM (SELECT DISTINCT customer_id FROM links) JOIN reached ON node = 'customer ' || customer_id
    GROUP BY customer_id),
rings AS (
    SELECT ring_id, count(DISTINCT customer_id) AS n_customers, count(DISTINCT terminal_id) AS n_terminals,
           count(DISTINCT tx_id) AS n_transactions
    FROM members JOIN links USING (customer_id) GROUP BY ring_id)
FROM members JOIN rings USING (ring_id)"""

DAILY_SERVING_COVERAGE = f"""
WITH {SCORE_CTES},
transactions AS (
    SELECT tx_id, min(tx_datetime) AS happened_at, count(DISTINCT tx_amount) FILTER (isfinite(tx_amount)) AS n_amounts,
           tx_id IN (SELECT tx_id FROM tx_features) AS stored, tx_id IN (SELECT tx_id FROM score_log) AS logged
    FROM (FROM tx_features UNION ALL BY NAME FROM score_log) GROUP BY tx_id),
first_scores AS (SELECT tx_id, min(scored_at) AS scored_at FROM scored GROUP BY tx_id)
SELECT happened_at::DATE AS tx_date, count(*) FILTER (stored) AS n_transactions,
       count(scored_at) FILTER (stored) AS n_scored,
       count(*) FILTER (stored AND scored_at > happened_at + INTERVAL 60 SECOND) AS n_slow,
       count(*) FILTER (stored AND logged) - n_scored AS n_unusable,
       count(*) FILTER (stored AND logged AND n_amounts > 1) AS n_amounts_differ,
       count(*) - n_transactions AS n_unknown,
       if(tx_date BETWEEN (SELECT min(tx_datetime)::DATE FROM score_log)
                      AND (SELECT max(tx_datetime)::DATE FROM score_log),
          n_scored / nullif(n_transactions, 0), NULL) AS coverage
FROM transactions LEFT JOIN first_scores USING (tx_id) WHERE happened_at IS NOT NULL GROUP BY tx_date"""
