"""Readers for log folders and for the input tables."""
