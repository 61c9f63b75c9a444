"""Batch jobs that chain operators and models and save their results in order."""
