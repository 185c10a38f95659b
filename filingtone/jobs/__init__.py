"""Batch jobs that read inputs, apply operators and write outputs."""
