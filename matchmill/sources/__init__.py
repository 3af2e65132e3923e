"""Data sources and sinks: tables, landed documents and the game API."""
