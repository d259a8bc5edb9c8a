"""Merge payment corrections and restate the affected totals."""
