"""Track ladder changes between consecutive snapshots."""
