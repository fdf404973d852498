"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenization and archives.

Nothing else in the library depends on this package. ``README.md`` in this folder describes each operator.
"""
