"""Operators that turn a document corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They read only the columns they document, so other columns can have any name. Filters preserve the
  input columns.
- Null text is treated as an empty string, and texts are always processed in full.
- Each row is a separate document, even if its ``doc_id`` is null or duplicated, unless documented otherwise.
- Empty input produces an empty result with the usual schema.
"""
