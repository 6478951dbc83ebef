"""Batch jobs that read the warehouse, run operators and publish the result."""
