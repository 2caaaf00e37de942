"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated, regardless of length;
- each input row produces one output row, including duplicate rows and rows with a null ``doc_id``;
- empty input produces an empty result with the usual schema;
- extra columns are ignored; if they are passed through, an output column overwrites one with the same name.
"""
