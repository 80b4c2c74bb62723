"""Completeness and freshness checks for the input data."""
