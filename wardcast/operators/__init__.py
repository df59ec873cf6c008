"""DataFrame operators that are robust to key skew.

They contain no claims-specific logic: keys, columns and vocabularies are passed as arguments.
"""
