"""Batch jobs that read inputs, apply operators, write outputs and return a run summary."""
