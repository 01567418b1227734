"""Structured Streaming jobs with durable checkpoints and exactly-once outputs."""
