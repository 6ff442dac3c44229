"""Streaming jobs run until all available input has been processed."""
