"""Generic DataFrame operators that are independent of the trip schema.

Column names passed to these operators must be plain identifiers that need no quoting in SQL.
"""
