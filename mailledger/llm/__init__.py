"""Operators that prepare text collections for language-model training.

Each module holds one operator and states its method, its result and how it
treats odd rows (nulls, empty texts, repeated rows).  ``queries`` applies them
to the tables of a data folder.
"""
