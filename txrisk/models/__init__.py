"""Fitting, evaluating and inspecting fraud models with MLlib."""
