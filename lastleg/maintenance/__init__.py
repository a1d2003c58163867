"""Batch jobs that load the staging log and refresh the summary tables."""
