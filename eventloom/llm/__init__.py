"""Training data preparation for language models. Nothing else in the library imports this package.

Operators read only the specified columns, so extra columns never affect them, regardless of
their names. Null text is treated as empty, and empty input produces an empty result.
"""
