"""Batch jobs that take inputs and locations and publish results. Each is safe to rerun after an interruption."""
