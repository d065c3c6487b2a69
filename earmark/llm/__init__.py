"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with ``doc_id`` (long) and ``text`` columns. Unless its
docstring says otherwise:

- words are delimited by ASCII whitespace, and null text is treated as empty;
- texts of any length are processed without truncation;
- each input row produces one output row, even with duplicate rows or ids, and empty input produces empty output;
- other columns pass through unchanged, unless overwritten by an output column of the same name.
"""
