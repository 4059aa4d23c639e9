"""Scoring with deployed models, and logging of predictions and their actual costs."""
