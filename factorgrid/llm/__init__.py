"""Operators that prepare a text corpus for training language models.

Each module holds one operator as DataFrame functions with their parameters;
``queries`` applies them to a folder of tables.  Nothing else in the library
imports this package.
"""
