"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Any other columns are passed
through or ignored, regardless of name. Ids may be null or duplicated, and null text is treated as
empty. Nothing else in the library depends on this package.
"""
