"""Batch jobs that modify stored data. Each job takes its inputs, targets and clock as arguments."""
