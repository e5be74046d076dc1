"""Batch jobs that persist their results. Each job is safe to rerun after a failure."""
