"""Operators that turn a text corpus into training data. No other subpackage depends on them."""
