"""DuckDB SQL equivalents of the `preparation` plans."""

from txrisk.plans.shared_sql import FEATURE_CTES
from txrisk.schema import FEATURES, RATIOS

RELATIVE_FEATURES = (
    f"WITH {FEATURE_CTES} SELECT tx_id, {', '.join(RATIOS)} FROM featured"
)

INVALID_ROW_QUARANTINE = f"""
WITH {FEATURE_CTES}
SELECT tx_id, tx_datetime, tx_fraud, len(bad)::INT AS n_bad, array_to_string(bad, ',') AS bad_features
FROM featured WHERE NOT valid"""

TIME_SPLIT_ROWS = f"""
WITH {FEATURE_CTES} SELECT tx_id, tx_datetime, tx_fraud, split_name FROM featured WHERE split_name IS NOT NULL"""

SPLIT_SUMMARY = f"""
WITH {FEATURE_CTES},
slices AS (
    SELECT split_name, (SELECT max(tx_datetime) FROM tx_features) - to_days(starts) AS starts_at,
           (SELECT max(tx_datetime) FROM tx_features) - to_days(ends) AS ends_before
    FROM (VALUES ('train', NULL, 14), ('validation', 14, 7), ('test', 7, NULL)) AS bounds(split_name, starts, ends))
SELECT split_name, starts_at, ends_before, count(tx_id) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_fraud,
       count(tx_id) FILTER (tx_fraud IS NULL OR tx_fraud NOT IN (0, 1)) AS n_unlabelled,
       count(*) FILTER (NOT valid) AS n_skipped,
       count(DISTINCT customer_id) AS n_customers,
       n_fraud / nullif(n_rows, 0) AS fraud_share
FROM slices LEFT JOIN featured USING (split_name) GROUP BY split_name, starts_at, ends_before"""

ROLLING_SPLIT_PLAN = """
WITH runs AS (
    SELECT tx_datetime::DATE AS run_date, max(tx_datetime) AS latest,
           latest - INTERVAL 14 DAY AS validation_start, latest - INTERVAL 7 DAY AS test_start
    FROM tx_features WHERE tx_datetime IS NOT NULL GROUP BY run_date),
sizes AS (
    SELECT run_date, validation_start, test_start,
           count(*) FILTER (tx_datetime < validation_start) AS n_train,
           count(*) FILTER (tx_datetime >= validation_start AND tx_datetime < test_start) AS n_validation,
           count(*) FILTER (tx_datetime >= test_start) AS n_test,
           count(*) FILTER (tx_datetime < validation_start AND tx_fraud = 1) AS n_train_fraud
    FROM runs JOIN tx_features ON tx_datetime <= latest GROUP BY ALL)
SELECT *, if(n_train_fraud NOT IN (0, n_train), n_train / (2 * (n_train - n_train_fraud)), NULL) AS weight_for_legit,
          if(n_train_fraud NOT IN (0, n_train), n_train / (2 * n_train_fraud), NULL) AS weight_for_fraud
FROM sizes"""

CLASS_WEIGHTED_TRAIN_ROWS = f"""
WITH {FEATURE_CTES}
SELECT tx_id, tx_fraud, count(*) OVER () / (2 * count(*) OVER (PARTITION BY tx_fraud IS DISTINCT FROM 1))
           AS class_weight
FROM featured WHERE split_name = 'train'"""

SCALER_STATISTICS = f"""
WITH {FEATURE_CTES}
SELECT feature, feature_index, count(value) AS n_rows, avg(value) AS mean_value,
       if(count(DISTINCT value) = 1, 0, stddev_samp(value)) AS std_value
FROM feature_names LEFT JOIN (FROM feature_values WHERE valid AND split_name = 'train') USING (feature)
GROUP BY feature, feature_index"""

_STANDARDISED_COLUMNS = ", ".join(
    f"coalesce(({name} - (SELECT avg({name}) FROM train))"
    f" / (SELECT stddev_samp({name}) FROM train HAVING min({name}) < max({name})), 0) AS {name}"
    for name in FEATURES
)

SCALED_FEATURE_VECTORS = f"""
WITH {FEATURE_CTES}, train AS (FROM featured WHERE valid AND split_name = 'train')
SELECT tx_id, split_name, {_STANDARDISED_COLUMNS} FROM featured WHERE valid AND split_name IS NOT NULL"""

EXTRACT_DATE_RANGE_SAMPLE = """
SELECT tx_datetime::DATE AS tx_date, count(*) AS n_rows, count(DISTINCT tx_id) AS n_transactions,
       count(DISTINCT customer_id) AS n_customers, count(*) FILTER (tx_fraud = 1) AS n_fraud,
       round(coalesce(sum(tx_amount) FILTER (isfinite(tx_amount)), 0), 4) AS amount
FROM tx_features WHERE tx_datetime::DATE BETWEEN '2024-11-20' AND '2024-11-24' GROUP BY tx_date"""

HELD_OUT_OVERLAP = f"""
WITH {FEATURE_CTES},
ids AS (
    SELECT split_name, tx_fraud, unnest(['tx_id', 'customer_id', 'terminal_id']) AS id_column,
           unnest([tx_id, customer_id, terminal_id]) AS id
    FROM featured),
train AS (
    SELECT id_column, id, true AS known, bool_or(tx_fraud = 1) AS defrauded
    FROM ids WHERE split_name = 'train' GROUP BY id_column, id)
SELECT split_name, id_column, count(DISTINCT id) AS n_ids, count(DISTINCT id) FILTER (known) AS n_known_ids,
       count(*) AS n_rows, count(*) FILTER (known) AS n_known_rows, count(*) FILTER (tx_fraud = 1) AS n_fraud,
       count(*) FILTER (tx_fraud = 1 AND defrauded) AS n_known_fraud
FROM ids LEFT JOIN train USING (id_column, id)
WHERE split_name <> 'train' AND id IS NOT NULL GROUP BY split_name, id_column"""
