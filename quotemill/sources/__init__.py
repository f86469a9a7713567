"""Readers for landed data and storage for derived tables."""
