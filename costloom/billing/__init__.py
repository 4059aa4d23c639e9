"""Billing exports and provider cost history: ingestion, audit and cost analysis."""
