"""Text preparation for language model training: filtering, deduplication, secrets, mixing, sharding and tokenization.

Nothing else in the library depends on this package. Operators that add columns to their input overwrite existing
columns of the same name and leave all other columns unchanged, regardless of their names.
"""
