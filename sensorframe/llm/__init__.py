"""Operators that turn a text corpus into training data for language models.

They use the library's shared utilities, but nothing outside this package depends on them.
"""
