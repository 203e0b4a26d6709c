"""Training corpus preparation: filters, classifiers, deduplication and packing.

Every operator takes a DataFrame with ``doc_id`` and ``text``. A ``doc_id`` identifies one text, but
duplicate rows are allowed. Nothing else in the library depends on this package.
"""
