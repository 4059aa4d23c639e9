"""Training, comparison, tuning and explanation of forecasting models."""
