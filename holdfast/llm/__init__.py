"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library imports this package. ``jobs`` applies the operators to the sample tables.

Operators read only their documented columns, so extra columns never cause name collisions, and return
no rows for empty input. Each docstring specifies how nulls, ties and duplicate rows are handled.
"""
