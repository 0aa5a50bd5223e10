"""Operators that turn a raw text corpus into training data for language models.

Operators read only the specified input columns, so other columns can have any name.
"""
