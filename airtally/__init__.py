"""Spark jobs for television audience measurement from set-top box events."""

__version__ = "0.1.0"
