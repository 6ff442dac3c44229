"""Model validation, tuning and adaptation."""
