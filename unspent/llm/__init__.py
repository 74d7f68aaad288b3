"""Operators for preparing text and vectors as training data.

Each module holds one operator with its own general interface; ``queries`` applies them
to whole tables.  Nothing outside this package imports it.
"""
