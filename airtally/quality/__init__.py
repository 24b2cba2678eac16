"""Data quality checks for the event feed and the metrics derived from it."""
