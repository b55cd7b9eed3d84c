"""Common job utilities: shared storage, size-aware joins, distributed row indexing and Arrow batch processing."""
