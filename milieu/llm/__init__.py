"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless an operator says otherwise:

* every row is a document, even if its ``doc_id`` is null or duplicated;
* null text is treated as empty, and invalid UTF-8 as U+FFFD;
* texts are never truncated, regardless of length;
* other columns are ignored regardless of name, and filters pass them through unchanged;
* an empty corpus produces an empty result with the same output schema.
"""
