"""Operators that prepare a text corpus for training language models.

Input documents have an integer `doc_id` column and a string `text` column. Operators that return documents
preserve all other columns, and any column they add overwrites an existing column of the same name.
"""
