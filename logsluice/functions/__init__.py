"""Column expressions for regexes, timestamps, raw bytes, CSV, FIX and JSON."""
