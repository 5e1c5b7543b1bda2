"""Ingestion jobs and reports for the JSON and XML document feeds."""
