"""Readers and writers for tables, CSV input files, word lists, models and summaries."""
