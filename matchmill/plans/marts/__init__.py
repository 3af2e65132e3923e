"""The dashboard's three data marts, with full rebuilds, incremental updates and historical backfills."""
