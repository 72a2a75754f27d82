"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Unless documented otherwise, other columns are
ignored regardless of name, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, and an empty corpus
produces an empty result. Texts are never truncated, so a task's memory use is proportional to its longest text.
"""
