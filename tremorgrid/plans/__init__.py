"""Batch jobs that load, build and validate the warehouse."""
