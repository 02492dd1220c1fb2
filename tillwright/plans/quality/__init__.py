"""Read-only data quality checks for the logs, the store and the pending statements."""
