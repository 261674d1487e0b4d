"""Operators that turn a corpus of documents into training data for language models.

Each operator takes and returns DataFrames. A documents table requires ``doc_id`` and ``text``.
Other columns pass through, unless replaced by an output column of the same name.
Nothing outside this subpackage depends on it.
"""
