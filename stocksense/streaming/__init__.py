"""Structured Streaming jobs: each micro-batch runs the batch operators in ``foreachBatch``."""
