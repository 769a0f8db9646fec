"""Operators that prepare text for language-model training, and their queries.

Every operator takes a DataFrame and column names and returns a DataFrame; the
functions in :mod:`changeflow.llm.queries` apply them to the document tables.
"""
