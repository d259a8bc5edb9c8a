"""Snowflake-schema warehouse: one fact table, four dimensions, and their loads, checks and views."""
