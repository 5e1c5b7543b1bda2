"""Loads, audits and reports for temperature sensor data."""
