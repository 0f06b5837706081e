"""Prepare language model training data from web pages and raw documents.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and are unaffected by extra columns of any name.
Null text is treated as empty, text is never truncated, and empty input produces empty output. Rows with the same id
are treated as duplicates of one document.
"""
