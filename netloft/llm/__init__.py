"""Text corpus preparation for language model training: filtering, deduplication, scanning, mixing and packing.

Document operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Nothing else
in the library depends on this package.
"""
