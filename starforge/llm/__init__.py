"""Operators that turn raw text and web pages into training data for language models.

Document DataFrames have `doc_id` and `text` columns. Each operator reads only the columns it
explicitly references, so other columns may have any name.
"""
