"""Batch jobs that modify a warehouse: loads, model builds, incremental runs and maintenance."""
