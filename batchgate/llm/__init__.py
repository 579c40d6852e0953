"""Operators that turn a table of documents into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a string ``text``, and follow these conventions:

* Null text is treated as an empty string, and empty input produces an empty result.
* ``doc_id`` identifies a document. Cross-document operators ignore rows with a null id and treat
  rows with the same id as a single document (see ``documents.deduplicate_by_id``).
* Other columns may have any name. Reports omit them, and filters pass them through unchanged.
* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
