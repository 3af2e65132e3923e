"""Streaming jobs that update tables incrementally as new files land.

Rows may arrive months late and must still be processed, so no watermark could safely evict state.
State is therefore kept in partitioned tables, where a batch reads and rewrites only the affected
partitions, rather than in a state store that would grow without bound.
"""
