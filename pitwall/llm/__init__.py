"""Operators that prepare web text for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies them to
the corpus tables.  Nothing else in the library depends on this subpackage.
"""
