"""Structured Streaming jobs that resume from a state directory and publish batches exactly once."""
