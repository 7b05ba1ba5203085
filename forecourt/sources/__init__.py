"""Readers for the input tables and for the CSV and JSON feeds."""
