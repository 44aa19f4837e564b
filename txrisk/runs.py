"""Run tracking constants, shared by the job that writes runs and the reports that read them."""

from datetime import timedelta

# Run statuses.
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# A run that has not ended within this timeout is considered stale.
STALE_AFTER = timedelta(hours=12)

# The kinds of entry that a run logs.
TAG, PARAM, METRIC = "tag", "param", "metric"

DEFAULT_EXPERIMENT = "fraud_detection"
DEVELOPMENT_EXPERIMENT = "fraud_detection_test"
DEFAULT_RUN_NAME = "fraud_detection_rf"

# Appended to the experiment name to form the registered model name.
MODEL_NAME_SUFFIX = "_model"

# The metrics that every training run logs.
RUN_METRICS = (
    "val_recall_at_fpr",
    "val_fpr",
    "test_recall_at_selected_threshold",
    "test_fpr_at_selected_threshold",
    "test_pr_auc",
)
