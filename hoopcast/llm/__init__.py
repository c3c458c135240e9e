"""Preparing text corpora for language-model training.

Each module holds one operator on a ``documents`` frame (doc_id, text, lang,
source, n_chars); ``queries`` applies them to a folder of tables.
"""
