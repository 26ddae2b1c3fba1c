"""Severity and resolution-time models: inputs, training, evaluation and scoring."""
