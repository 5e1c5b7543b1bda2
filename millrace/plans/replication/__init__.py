"""Replication of the five document collections into warehouse tables."""
