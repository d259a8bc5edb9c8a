"""The transaction report: daily activity and distributions of amounts and balance drains."""
