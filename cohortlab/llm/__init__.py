"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with at least ``doc_id`` and ``text``. They read only their
documented columns, so extra columns with any name are allowed. The rest of the library does
not depend on this package.
"""
