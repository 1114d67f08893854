"""Batch jobs that chain readers, operators and models, and write to caller-supplied paths."""
