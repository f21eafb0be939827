"""Operators that turn web pages and documents into training data for language models.

Each operator reads only its documented columns, tolerates extra columns and treats null text as an
empty string. Nothing else in the library depends on this package.
"""
