"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Reporting
operators return one row per input row. Operators that filter or transform documents preserve all
other columns, regardless of name. The entry points that read a data directory are in `jobs`.
"""
