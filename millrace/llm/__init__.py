"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless noted otherwise:

- Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
- Texts are never truncated, regardless of length.
- Row-wise labelling operators keep every row, and overwrite any existing column with the same name
  as an output column.
- Operators that refer to documents by id drop rows with a null id. Rows with the same id are
  deduplicated into one document, keeping the maximum ``text``.
- Additional columns are ignored, regardless of their names.
- Ties are broken by the smallest ``doc_id``, and empty input produces an empty result.
"""
