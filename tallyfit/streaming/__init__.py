"""Structured Streaming jobs that resume from their checkpoints, and their input sources."""
