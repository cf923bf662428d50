"""Structured Streaming jobs that write each micro-batch exactly once and resume from checkpoints."""
