"""Corpus preprocessing for language model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as empty, and text is never truncated.
* Other columns are ignored, regardless of name. Filtering operators pass them through unchanged.
* ``doc_id`` may be null or duplicated. Row-wise operators process each row independently.
  Operators that compare texts define a *document* as a distinct ``(doc_id, text)`` pair.
* Empty input produces an empty result with the usual schema.
"""
