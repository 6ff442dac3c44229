"""Parsing, validation, ingestion and reporting for delivered CSV files."""
