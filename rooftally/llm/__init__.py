"""Operators that turn crawled pages and documents into training data for language models.

Each module implements one operator that takes and returns DataFrames; ``queries`` runs them on a directory of tables.
Operators read only the columns they reference, so extra columns are safe, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
