"""Readers for the feeds and collections, each with an explicit schema."""
