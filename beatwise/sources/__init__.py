"""Readers for the incident tables, raw CSV files and delivered feed lines."""
