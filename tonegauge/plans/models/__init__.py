"""Training, updating and inspecting the polarity model."""
