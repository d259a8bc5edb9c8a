"""Analyses of payments against unemployment, CPI and the USD/EUR exchange rate."""
