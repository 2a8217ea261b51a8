"""Batch jobs that load, audit and publish stored tables."""
