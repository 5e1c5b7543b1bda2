"""Millrace: Spark jobs that load file feeds and document collections into warehouse tables."""

__version__ = "0.1.0"
