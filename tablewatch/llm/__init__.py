"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing and archiving.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They share these conventions:

- Documents are ordered by id, nulls last. Different texts with the same id are different documents, in an
  arbitrary but deterministic order. Rows with the same id and text are *duplicates* of one document.
- Null text is treated as empty, and an empty table produces an empty result.
- Texts are processed whole. Task memory scales with the longest text, never with the size of a group of documents.
- Other columns are ignored or passed through. An input column with the same name as an output column is overwritten.
"""
