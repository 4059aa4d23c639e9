"""Forecast and cost monitoring: drift, error, spikes, anomalies and recommended actions."""
