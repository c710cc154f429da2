"""Corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

- null text is treated as empty, and texts of any length are processed without truncation;
- every row is processed, including rows with a null or duplicate ``doc_id``;
- empty input produces an empty result;
- other columns are not read, so their names cannot collide with output columns.

Nothing else in the library imports this subpackage.
"""
