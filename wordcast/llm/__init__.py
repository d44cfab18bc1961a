"""Text preparation for language-model training: extraction, filtering, deduplication, surrogates, mixing and packing.

Each operator has its own module, and `jobs` applies the operators to the tables in a data directory. Nothing else in
the library depends on this package.
"""
