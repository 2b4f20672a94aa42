"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own general interface; `queries`
applies them to the tables of a folder.  Nothing else in the library imports
this subpackage.
"""
