"""Readers for event tables, landed event files and program files."""
