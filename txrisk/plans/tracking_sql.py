"""DuckDB SQL equivalents of the `tracking` plans."""

from txrisk.plans.shared_sql import POLICY_CTES
from txrisk.runs import RUN_METRICS

_METRIC_COLUMNS = ", ".join(
    f"max(number) FILTER (entry_kind = 'metric' AND entry_name = '{name}') AS {name}"
    for name in RUN_METRICS
)

_RUN_RECORD_CTES = rf"""
winners AS (
    SELECT *, if(regexp_full_match(entry_value, ' *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *')
                 AND isfinite(try_cast(entry_value AS DOUBLE)), try_cast(entry_value AS DOUBLE), NULL) AS number
    FROM run_entries
    QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_name ORDER BY logged_at DESC, entry_id DESC) = 1),
records AS (
    SELECT run_id, experiment, coalesce(nullif(run_name, ''), 'fraud_detection_rf') AS run_name, status, started_at,
           (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
           count(*) FILTER (entry_kind = 'tag') AS n_tags, count(*) FILTER (entry_kind = 'param') AS n_params,
           count(*) FILTER (entry_kind = 'metric') AS n_metrics,
           max(entry_value) FILTER (entry_kind = 'tag' AND entry_name = 'model_type') AS model_type,
           max(entry_value) FILTER (entry_kind = 'param' AND entry_name = 'input_path') AS input_path,
           max(number) FILTER (entry_kind = 'param' AND entry_name = 'threshold') AS threshold, {_METRIC_COLUMNS}
    FROM training_runs LEFT JOIN winners USING (run_id) GROUP BY ALL)"""

RUN_RECORDS = f"WITH {_RUN_RECORD_CTES} SELECT * EXCLUDE (started_at) FROM records"

RUN_METRIC_CHANGES = f"""
WITH {_RUN_RECORD_CTES}
SELECT run_id, experiment, lag(run_id) OVER in_order AS previous_run_id,
       test_pr_auc, test_pr_auc - lag(test_pr_auc) OVER in_order AS pr_auc_change,
       threshold, threshold - lag(threshold) OVER in_order AS threshold_change,
       if(previous_run_id IS NULL, NULL, greatest(started_at::DATE - lag(started_at::DATE) OVER in_order - 1, 0))::INT
           AS days_missed
FROM records WHERE status = 'FINISHED' WINDOW in_order AS (PARTITION BY experiment ORDER BY started_at, run_id)"""

BEST_RUNS_PER_EXPERIMENT = f"""
WITH {_RUN_RECORD_CTES}
SELECT experiment, (row_number() OVER (PARTITION BY experiment ORDER BY test_pr_auc DESC, started_at DESC,
             run_id))::INT AS place,
       run_id, test_pr_auc, test_fpr_at_selected_threshold AS test_fpr,
       (SELECT max(model_version) FROM model_registry WHERE model_registry.run_id = records.run_id) AS model_version
FROM records WHERE status = 'FINISHED' AND test_pr_auc IS NOT NULL QUALIFY place <= 3"""

REGISTER_MODEL_VERSIONS = """
SELECT model_name, model_version, run_id, model_path, false AS is_new FROM model_registry
UNION ALL
SELECT experiment || '_model',
       (SELECT coalesce(max(model_version), 0) FROM model_registry WHERE model_name = experiment || '_model')
           + row_number() OVER (PARTITION BY experiment ORDER BY started_at, run_id),
       run_id, model_path, true
FROM training_runs ANTI JOIN model_registry USING (run_id) WHERE status = 'FINISHED' AND auto_register"""

RESOLVE_VERSION_POLICIES = f"""
WITH {POLICY_CTES}
SELECT model_name, model_version, model_version = max(model_version) OVER (PARTITION BY model_name) AS is_latest,
       CASE WHEN policies.run_id IS NULL THEN 'no_run' WHEN policy_json IS NULL THEN 'no_policy'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN threshold IS NULL THEN 'no_threshold' ELSE 'ok' END AS policy_status,
       threshold,
       if(policy_status = 'ok' AND json_type(document, '$.comparison') = 'VARCHAR', document ->> '$.comparison', NULL)
           AS comparison,
       if(policy_status = 'ok' AND json_type(document, '$.max_validation_fpr') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(document ->> '$.max_validation_fpr' AS DOUBLE), NULL) AS max_validation_fpr
FROM model_registry LEFT JOIN policies ON policies.run_id = model_registry.run_id"""

EXPERIMENT_HEALTH = """
WITH runs AS (
    SELECT *, max(started_at) OVER () AS newest,
           max(started_at) FILTER (status = 'FINISHED') OVER (PARTITION BY experiment) AS last_success_at
    FROM training_runs)
SELECT experiment, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED') AS n_finished,
       count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'RUNNING' AND started_at + INTERVAL 12 HOUR < newest) AS n_stuck,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (status = 'FINISHED') AS mean_seconds,
       last_success_at,
       count(*) FILTER (status = 'FAILED' AND (started_at > last_success_at) IS NOT FALSE) AS n_failed_since,
       (newest::DATE - last_success_at::DATE)::INT AS days_since_success
FROM runs GROUP BY experiment, newest, last_success_at"""

RUN_FAILURE_CAUSES = r"""
WITH failures AS (
    SELECT *, [line FOR line IN string_split(error_text, chr(10))
               IF line[1] NOT IN (' ', chr(9)) AND NOT starts_with(line, 'Traceback ')] AS message,
           EXISTS (FROM training_runs AS retry
                   WHERE retry.experiment = failed.experiment AND retry.status = 'FINISHED'
                     AND retry.started_at > failed.started_at AND retry.started_at::DATE = failed.started_at::DATE)
               AS made_good
    FROM training_runs AS failed WHERE status = 'FAILED')
SELECT coalesce(nullif(trim(regexp_replace(array_to_string(message, ' '), '[ \r]+', ' ', 'g'), ' '), ''), 'unknown')
           AS cause,
       count(*) AS n_runs, count(DISTINCT experiment) AS n_experiments, count(*) FILTER (made_good) AS n_made_good,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS seconds_lost, max(started_at) AS last_seen_at
FROM failures GROUP BY cause"""
