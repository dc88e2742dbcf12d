"""Readers for the study tables and for folders of CSV and JSON files."""
