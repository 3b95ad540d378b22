"""Operators that turn a web crawl into training data for language models.

The rest of the library does not depend on this package. ``queries`` applies each operator to a
directory of tables; the other modules take and return DataFrames and columns.
"""
