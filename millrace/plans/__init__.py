"""Batch jobs and reports, grouped by data domain."""
