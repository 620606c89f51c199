"""Shared test utilities: synthetic tables, a pure-Python reference implementation and assertions."""
