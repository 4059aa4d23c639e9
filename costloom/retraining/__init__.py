"""Retraining: validated datasets from the prediction log and monitoring-triggered training."""
