"""Fraud reporting, breakdowns, alert thresholds and detection rules."""
