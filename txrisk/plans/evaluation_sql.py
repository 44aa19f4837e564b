"""DuckDB SQL equivalents of the `evaluation` plans that have exact results."""

from txrisk.plans.shared_sql import SCORE_CTES

_CONFUSION_COUNTS = """
    count(*) FILTER (tx_fraud = 1 AND fraud_score >= threshold) AS tp,
    count(*) FILTER (tx_fraud = 0 AND fraud_score >= threshold) AS fp,
    count(*) FILTER (tx_fraud = 1 AND fraud_score < threshold) AS fn,
    count(*) FILTER (tx_fraud = 0 AND fraud_score < threshold) AS tn"""

_SWEEP_CTES = f"""{SCORE_CTES},
tried AS (SELECT *, unnest(range(17))::INT AS step FROM labelled WHERE split_name = 'validation'),
sweep AS (
    SELECT run_id, step, threshold, {_CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS fpr
    FROM (SELECT *, 0.1::DOUBLE + step * '0.05000000000000002'::DOUBLE AS threshold FROM tried)
    GROUP BY run_id, step, threshold),
chosen AS (
    FROM sweep WHERE recall IS NOT NULL AND fp + tn > 0 AND 20 * fp <= fp + tn
    QUALIFY step = min(step) OVER (PARTITION BY run_id))"""

# Metrics from using each distinct score as the threshold, partitioned by `keys`.
_OPERATING_POINTS = """
    SELECT DISTINCT {keys}, fraud_score,
           count(*) FILTER (tx_fraud = 1) OVER downwards AS tp, count(*) FILTER (tx_fraud = 0) OVER downwards AS fp,
           count(*) FILTER (tx_fraud = 1) OVER whole AS frauds, count(*) FILTER (tx_fraud = 0) OVER whole AS legits,
           tp / (tp + fp) AS alert_precision, tp / nullif(frauds, 0) AS recall, fp / nullif(legits, 0) AS fpr
    FROM labelled WINDOW whole AS (PARTITION BY {keys}), downwards AS (PARTITION BY {keys} ORDER BY fraud_score DESC)"""

THRESHOLD_SWEEP = f"WITH {_SWEEP_CTES} FROM sweep"

CHOOSE_THRESHOLD = f"""
WITH {_SWEEP_CTES},
policies AS (
    SELECT run_id, threshold, recall AS val_recall, fpr AS val_fpr, 1 AS positive_class, 'probability' AS score_column,
           1 AS score_index, '>=' AS comparison, 0.05::DOUBLE AS max_validation_fpr
    FROM chosen),
runs AS (SELECT run_id, count(DISTINCT tx_fraud) AS n_classes FROM tried GROUP BY run_id)
SELECT run_id, CASE WHEN n_classes < 2 THEN 'one_class' WHEN threshold IS NULL THEN 'over_cap' ELSE 'chosen' END
           AS outcome,
       policies.* EXCLUDE (run_id)
FROM runs LEFT JOIN policies USING (run_id)"""

TEST_METRICS_AT_THRESHOLD = f"""
WITH {_SWEEP_CTES}
SELECT run_id, threshold, {_CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS test_recall, fp / nullif(fp + tn, 0) AS test_fpr,
       20 * fp > fp + tn AS over_cap
FROM (SELECT run_id, threshold FROM chosen) LEFT JOIN (FROM labelled WHERE split_name = 'test') USING (run_id)
GROUP BY run_id, threshold"""

FINEST_THRESHOLD_UNDER_CAPS = f"""
WITH {SCORE_CTES}, points AS ({_OPERATING_POINTS.format(keys="run_id, split_name")}),
tried AS (SELECT *, unnest([1, 10, 50]) AS cap_per_mille FROM points WHERE split_name = 'validation'),
best AS (
    FROM tried WHERE legits > 0 AND 1000 * fp <= cap_per_mille * legits
    QUALIFY fraud_score = min(fraud_score) OVER (PARTITION BY run_id, cap_per_mille))
SELECT run_id, cap_per_mille, fraud_score AS threshold, recall AS val_recall, fpr AS val_fpr
FROM (SELECT DISTINCT run_id, cap_per_mille FROM tried) LEFT JOIN best USING (run_id, cap_per_mille)"""

CHEAPEST_THRESHOLD = f"""
WITH {_SWEEP_CTES},
charges AS (
    SELECT run_id, threshold, fpr, split_name,
           CASE WHEN fraud_score >= threshold THEN 5
                WHEN tx_fraud = 1 AND isfinite(tx_amount) AND tx_amount > 0 THEN tx_amount ELSE 0 END AS charge
    FROM sweep JOIN labelled USING (run_id) WHERE recall IS NOT NULL AND fpr IS NOT NULL),
costs AS (
    SELECT run_id, threshold, round(sum(charge) FILTER (split_name = 'validation'), 4) AS val_cost, fpr AS val_fpr,
           round(coalesce(sum(charge) FILTER (split_name = 'test'), 0), 4) AS test_cost
    FROM charges GROUP BY ALL),
capped AS (
    SELECT run_id, threshold AS capped_threshold, test_cost AS capped_test_cost
    FROM costs SEMI JOIN chosen USING (run_id, threshold))
FROM costs LEFT JOIN capped USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_cost, threshold) = 1"""

ROLLING_THRESHOLD_BACKTEST = f"""
WITH {SCORE_CTES},
dated AS (SELECT *, tx_datetime::DATE AS tx_date FROM labelled WHERE tx_datetime IS NOT NULL),
dates AS (SELECT DISTINCT run_id, tx_date FROM dated),
tried AS (SELECT *, 0.1::DOUBLE + unnest(range(17)) * '0.05000000000000002'::DOUBLE AS threshold FROM dates),
within_cap AS (
    SELECT run_id, tried.tx_date, threshold, count(*) FILTER (fraud_score >= threshold) / count(*) AS earlier_fpr
    FROM tried JOIN dated USING (run_id) WHERE tx_fraud = 0 AND tried.tx_date - dated.tx_date BETWEEN 1 AND 7
    GROUP BY ALL HAVING 20 * count(*) FILTER (fraud_score >= threshold) <= count(*)),
chosen AS (FROM within_cap QUALIFY threshold = min(threshold) OVER (PARTITION BY run_id, tx_date))
SELECT run_id, tx_date, count(*) AS n_rows, threshold, earlier_fpr,
       avg((fraud_score >= threshold)::INT) FILTER (tx_fraud = 1) AS recall,
       avg((fraud_score >= threshold)::INT) FILTER (tx_fraud = 0) AS fpr
FROM dated LEFT JOIN chosen USING (run_id, tx_date) GROUP BY run_id, tx_date, threshold, earlier_fpr"""

PRECISION_RECALL_CURVE = f"WITH {SCORE_CTES} SELECT * EXCLUDE (frauds, legits) FROM ({_OPERATING_POINTS.format(keys='run_id')})"

PR_AUC_EXACT = f"""
WITH {SCORE_CTES}, points AS ({_OPERATING_POINTS.format(keys="run_id, split_name")}),
strips AS (
    SELECT *, (recall - lag(recall, 1, 0) OVER downwards)
              * (alert_precision + lag(alert_precision, 1, alert_precision) OVER downwards) / 2 AS area
    FROM points WHERE split_name IS NOT NULL
    WINDOW downwards AS (PARTITION BY run_id, split_name ORDER BY fraud_score DESC))
SELECT run_id, split_name, frauds + legits AS n_rows, frauds AS n_fraud, coalesce(sum(area), 0) AS pr_auc
FROM strips GROUP BY ALL"""

SCORE_CALIBRATION = f"""
WITH {SCORE_CTES}
SELECT run_id, least(floor(fraud_score * 10), 9)::INT AS score_band, count(*) AS n_rows,
       count(*) FILTER (tx_fraud = 1) AS n_fraud, avg(fraud_score) AS mean_score, n_fraud / n_rows AS fraud_rate,
       avg((fraud_score - tx_fraud) ** 2) AS brier
FROM labelled GROUP BY run_id, score_band"""
