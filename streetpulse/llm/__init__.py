"""Prepare text corpora for language-model training: filter, deduplicate, score and tokenize.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Other
columns are never read, regardless of name; operators that filter or rewrite documents pass them
through. Nothing else in the library depends on this package.
"""
