"""DuckDB SQL equivalents of the `data_quality` plans that have exact results."""

from itertools import combinations

from txrisk.plans.shared_sql import CUSTOMER_WINDOWS, FEATURE_CTES
from txrisk.schema import FEATURES

FEATURE_PROFILE = f"""
WITH {FEATURE_CTES},
inputs AS (
    SELECT *, if(isfinite(value), value, NULL) AS finite FROM feature_values JOIN feature_names USING (feature)
    WHERE is_input AND split_name IS NOT NULL)
SELECT split_name, feature, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(value)) AS n_not_finite, count(finite) AS n_finite,
       count(DISTINCT finite) AS n_distinct, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS std_value
FROM inputs GROUP BY split_name, feature"""

FEATURE_DRIFT_PSI = f"""
WITH {FEATURE_CTES},
inputs AS (FROM feature_values WHERE isfinite(value)),
deciles AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM inputs WHERE split_name = 'train'
          GROUP BY feature)),
binned AS (
    SELECT feature, split_name, len([cut FOR cut IN cuts IF cut < value]) AS bin
    FROM inputs LEFT JOIN deciles USING (feature)),
wanted AS (SELECT feature, unnest(['validation', 'test']) AS compared FROM feature_names WHERE is_input),
bins AS (
    SELECT compared, feature, count(*) FILTER (split_name = 'train') AS in_train,
           count(*) FILTER (split_name = compared) AS in_slice
    FROM wanted LEFT JOIN binned USING (feature) GROUP BY compared, feature, bin),
shares AS (
    SELECT *, greatest(in_train / sum(in_train) OVER whole, 0.0001) AS p,
           greatest(in_slice / sum(in_slice) OVER whole, 0.0001) AS q
    FROM bins WINDOW whole AS (PARTITION BY compared, feature))
SELECT compared AS split_name, feature, sum(in_train)::BIGINT AS n_train, sum(in_slice)::BIGINT AS n_slice,
       if(n_train > 0 AND n_slice > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares GROUP BY compared, feature"""

_CORRELATION_PAIRS = ", ".join(
    f"{{'feature_a': '{a}', 'feature_b': '{b}', 'n_rows': count(*),"
    f" 'correlation': if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL)}}"
    for a, b in combinations(FEATURES, 2)
)

FEATURE_CORRELATIONS = f"""
WITH {FEATURE_CTES} SELECT unnest([{_CORRELATION_PAIRS}], recursive := true) FROM featured WHERE valid AND split_name = 'train'"""

FEATURE_LABEL_SEPARATION = f"""
WITH {FEATURE_CTES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2
               AS midrank
    FROM feature_values WHERE valid AND split_name = 'train' AND tx_fraud IN (0, 1))
SELECT feature, count(*) FILTER (tx_fraud = 1) AS n_fraud, count(*) FILTER (tx_fraud = 0) AS n_legit,
       avg(value) FILTER (tx_fraud = 1) AS mean_fraud, avg(value) FILTER (tx_fraud = 0) AS mean_legit,
       (sum(midrank) FILTER (tx_fraud = 1) - n_fraud * (n_fraud + 1) / 2) / nullif(n_fraud * n_legit, 0) AS roc_auc
FROM feature_names LEFT JOIN ranked USING (feature) GROUP BY feature"""

FEATURE_RULE_VIOLATIONS = """
WITH checked AS (
    SELECT 'count_5m_positive' AS rule_name, tx_id, customer_tx_count_5m >= 1 AS holds
    FROM tx_features WHERE customer_tx_count_5m IS NOT NULL
    UNION ALL SELECT 'count_today_positive', tx_id, customer_tx_count_today >= 1
    FROM tx_features WHERE customer_tx_count_today IS NOT NULL
    UNION ALL SELECT 'counts_nested', tx_id, customer_tx_count_5m <= customer_tx_count_1h
    FROM tx_features WHERE customer_tx_count_5m IS NOT NULL AND customer_tx_count_1h IS NOT NULL
    UNION ALL SELECT 'terminals_nested', tx_id, customer_unique_terminals_5m <= customer_unique_terminals_1h
                                            AND customer_unique_terminals_1h <= customer_unique_terminals_24h
    FROM tx_features WHERE COLUMNS('customer_unique_terminals_.*') IS NOT NULL
    UNION ALL SELECT 'diversity_in_range', tx_id, customer_terminal_diversity_5m BETWEEN 0 AND 1
                                              AND customer_terminal_diversity_1h BETWEEN 0 AND 1
    FROM tx_features WHERE isfinite(customer_terminal_diversity_5m) AND isfinite(customer_terminal_diversity_1h)
    UNION ALL SELECT 'day_matches_seconds', tx_id, tx_time_days = floor(tx_time_seconds / 86400)
    FROM tx_features WHERE tx_time_days IS NOT NULL AND isfinite(tx_time_seconds)
    UNION ALL SELECT 'hour_on_circle', tx_id, abs(hour_sin * hour_sin + hour_cos * hour_cos - 1) <= 0.0001
    FROM tx_features WHERE isfinite(hour_sin) AND isfinite(hour_cos)),
rules AS (
    SELECT unnest(['count_5m_positive', 'count_today_positive', 'counts_nested', 'terminals_nested',
                   'diversity_in_range', 'day_matches_seconds', 'hour_on_circle']) AS rule_name)
SELECT rule_name, count(tx_id) AS n_checked, count(*) FILTER (NOT holds) AS n_broken,
       count(DISTINCT tx_id) FILTER (NOT holds) AS n_transactions
FROM rules LEFT JOIN checked USING (rule_name) GROUP BY rule_name"""

_RECOUNTS = {
    "customer_tx_count_5m": "count(*) OVER last_5m",
    "customer_tx_count_1h": "count(*) OVER last_1h",
    "customer_unique_terminals_5m": "count(DISTINCT terminal_id) OVER last_5m",
    "customer_unique_terminals_1h": "count(DISTINCT terminal_id) OVER last_1h",
    "customer_unique_terminals_24h": "count(DISTINCT terminal_id) OVER last_24h",
}

STORED_FEATURE_PARITY = """
WITH transactions AS (
    SELECT DISTINCT tx_id, customer_id, terminal_id, tx_datetime FROM tx_features
    WHERE customer_id IS NOT NULL AND tx_datetime IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS feature, count({name}) AS n_compared, count(*) FILTER ({name} < recount) AS n_stored_lower,
       count(*) FILTER ({name} > recount) AS n_stored_higher, max(abs({name} - recount)) AS largest_gap
FROM tx_features
JOIN (SELECT DISTINCT customer_id, tx_datetime, {recount_expr} AS recount FROM transactions {CUSTOMER_WINDOWS})
     USING (customer_id, tx_datetime)""" for name, recount_expr in _RECOUNTS.items()
)
