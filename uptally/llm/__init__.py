"""Text preprocessing for language-model training: filtering, deduplication, search and packing.

Nothing else in the library depends on this package.
"""
