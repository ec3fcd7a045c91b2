"""Prepare a text corpus for language model training: filter, deduplicate, tokenize and pack.

Operators take documents with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, null text is treated as empty, text is never truncated, extra columns are ignored
regardless of their names, and empty input produces an empty result.
"""
