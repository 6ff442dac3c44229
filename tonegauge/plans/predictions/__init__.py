"""Predictions for individual posts and submissions."""
