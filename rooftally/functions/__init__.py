"""Column expressions composed of Spark's built-in functions.

Helpers that are applied to dozens of columns take and return SQL strings, which Spark parses in a single call.
"""
