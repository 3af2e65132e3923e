"""Ingestion from the game service into the lake, and from the lake into the raw tables."""
