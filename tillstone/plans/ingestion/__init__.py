"""Stage landed CSV files as Parquet and quarantine malformed input."""
