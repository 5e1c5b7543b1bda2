"""Marts and reports over sessions, events, tickets and reviews."""
