"""Operators that prepare a text corpus for training language models.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, all operators follow these rules:

- The output has one row per input row, so an empty corpus produces an empty result.
- Null text is treated as an empty string. Input text is never truncated.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
  Rows that share only an ID, or have a null ID, are evaluated separately.
- Other columns are ignored regardless of name. Operators that return the corpus preserve them.
"""
