"""Sentiment aggregations by hour, day and airline."""
