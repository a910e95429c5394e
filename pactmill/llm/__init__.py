"""Web corpus preprocessing for language model training.

The operators are independent of the contract jobs, and nothing else in the library imports them.
Each reads only the columns it documents, so extra columns are safe regardless of their names, and
each returns no rows for empty input. ``queries`` applies them to stored tables.
"""
