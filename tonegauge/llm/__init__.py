"""Operators that turn a web crawl into a training corpus for language models.

Input DataFrames have an integer `doc_id` and a string `text`. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""
