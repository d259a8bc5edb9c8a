"""Graph analysis of accounts: connectivity and exposure to fraudulent funds."""
