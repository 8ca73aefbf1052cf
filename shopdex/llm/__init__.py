"""Operators that prepare a text corpus for training language models.

``queries`` applies each operator to a directory of tables. Nothing else in the library depends on
this package.
"""
