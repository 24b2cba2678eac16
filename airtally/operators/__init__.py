"""Reusable DataFrame transformations that the metrics and jobs are built from."""
