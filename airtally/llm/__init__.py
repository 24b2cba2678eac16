"""Text corpus preparation for language models: cleaning, deduplication, tokenization and search.

Nothing else in the library depends on this package.
"""
