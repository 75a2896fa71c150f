"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite
input columns with the same names. Operators that return a report ignore any columns they don't need.
``queries`` applies each operator to the tables in a data directory.

Nothing else in the library depends on this subpackage.
"""
