"""Text corpus preparation for language models: filtering, deduplication, tokenization, packing and search.

Nothing else in the library depends on this package. See `README.md` in this directory for a guide.
"""
