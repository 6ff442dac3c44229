"""Structured Streaming jobs. Each starts, or resumes from its checkpoint, and returns the running query."""
