"""Data preparation for hourly forecasting: validation, features, splits and baselines."""
