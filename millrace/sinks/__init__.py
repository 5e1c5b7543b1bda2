"""Sinks for job output: a Parquet warehouse, a relational database and file exports."""
