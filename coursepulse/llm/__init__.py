"""Text corpus preparation for language model training: scans, filters, deduplication and packing.

Operators read documents from the ``doc_id`` and ``text`` columns. They do not assume that ids are
unique or non-null, read only the columns they name, and always process the full text.
"""
